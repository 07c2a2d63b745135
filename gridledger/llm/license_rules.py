"""Signatures of licenses and notices, as regular expressions over normalized words.

Normalized text is lower case, and everything but letters and digits is one space, so
``GPL-3.0`` reads ``gpl 3 0``.  Each line holds a label, a priority, the keywords that gate
the rule (a text without any of these words can't match it) and the expression, which has to
match whole words.

Priorities: 4 a sentence of the license itself, 3 a name with its version, 2 a name, 1 a hint.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


#: Phrases whose every occurrence is reported, whatever overlaps them.
PHRASES = (
    Rule("mit", 3, ("mit",), "under the mit license"),
    Rule("apache-2", 3, ("apache",), "apache license version 2"),
    Rule("cc-by-nc", 3, ("cc",), "cc by nc"),
)

SIGNATURES = """
mit | 4 | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 4 | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | 3 | mit | (expat|x11) mit licen[cs]e
mit | 2 | mit | mit licen[cs]ed?
mit | 2 | mit | licen[cs]ed under (the )?mit
mit | 2 | expat | expat licen[cs]e
mit-0 | 3 | mit | mit no attribution( licen[cs]e)?
mit-0 | 3 | mit | mit 0( licen[cs]e)?
x11 | 2 | x11 | x11 licen[cs]e
apache-2 | 4 | apache | you may not use this file except in compliance with the license you may obtain a copy of the license at (http|https) www apache org licenses license 2 0
apache-2 | 4 | www | (http|https) www apache org licenses license 2 0( txt| html)?
apache-2 | 3 | apache | apache (software )?licen[cs]e (version |v )?2( 0)?
apache-2 | 3 | apache | apache (v )?2( 0)? licen[cs]ed?
apache-2 | 3 | apache | licen[cs]ed? under (the )?apache 2( 0)?
apache-1.1 | 3 | apache | apache (software )?licen[cs]e (version |v )?1 1
apache-1 | 3 | apache | apache (software )?licen[cs]e (version |v )?1 0
apache | 2 | apache | apache (software )?licen[cs]e
bsd-2-clause | 4 | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-2-clause | 3 | bsd | bsd 2 clause( licen[cs]e)?
bsd-2-clause | 3 | bsd | (2|two) clause bsd( licen[cs]e)?
bsd-2-clause | 3 | bsd | (simplified|freebsd) bsd licen[cs]e
bsd-3-clause | 4 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | 3 | bsd | bsd 3 clause( licen[cs]e)?
bsd-3-clause | 3 | bsd | (3|three) clause bsd( licen[cs]e)?
bsd-3-clause | 3 | bsd | (new|revised|modified) bsd licen[cs]e
bsd-4-clause | 4 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause | 3 | bsd | bsd 4 clause( licen[cs]e)?
bsd-4-clause | 3 | bsd | (original|old|4 clause|four clause) bsd licen[cs]e
0bsd | 3 | bsd,0bsd | (zero clause bsd|bsd zero clause|0bsd)( licen[cs]e)?
bsd | 2 | bsd | bsd( style)? licen[cs]ed?
isc | 4 | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 2 | isc | isc licen[cs]e
gpl-1 | 3 | gnu | gnu general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?1( 0)?( only| or later| or any later version)?
gpl-2 | 3 | gnu | gnu general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?2( 0)?( only| or later| or any later version)?
gpl-3 | 3 | gnu | gnu general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?3( 0)?( only| or later| or any later version)?
gpl-2 | 3 | gpl,gplv2,gpl2 | (gnu )?(gpl (version |v )?2|gpl v2|gplv2|gpl2)( 0)?( only| or later)?
gpl-3 | 3 | gpl,gplv3,gpl3 | (gnu )?(gpl (version |v )?3|gpl v3|gplv3|gpl3)( 0)?( only| or later)?
gpl | 4 | gnu | you should have received a copy of the gnu general public license along with this program
gpl | 2 | gnu | gnu general public licen[cs]e
gpl | 2 | gpl | (gnu|under the|under) gpl( licen[cs]e)?
gpl | 2 | gpl | gpl licen[cs]ed?
gpl-classpath-exception | 3 | classpath | (gnu )?classpath exception
gpl-linking-exception | 3 | linking | gpl linking exception
lgpl-2 | 3 | lesser,library | gnu (lesser|library) general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?2( 0)?( only| or later| or any later version)?
lgpl-2.1 | 3 | lesser | gnu lesser general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?2 1( only| or later| or any later version)?
lgpl-3 | 3 | lesser | gnu lesser general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?3( 0)?( only| or later| or any later version)?
lgpl-2.1 | 3 | lgpl,lgplv2 | (gnu )?(lgpl (version |v )?2|lgpl v2|lgplv2) 1( only| or later)?
lgpl-3 | 3 | lgpl,lgplv3 | (gnu )?(lgpl (version |v )?3|lgpl v3|lgplv3)( 0)?( only| or later)?
lgpl | 2 | lesser,library | gnu (lesser|library) general public licen[cs]e
lgpl | 2 | lgpl | (gnu|under the|under) lgpl( licen[cs]e)?
agpl-3 | 3 | affero | gnu affero general public licen[cs]e( as published by the free software foundation)? (either )?(version |v )?3( 0)?( only| or later| or any later version)?
agpl-3 | 3 | agpl,agplv3 | (gnu )?(agpl (version |v )?3|agpl v3|agplv3)( 0)?( only| or later)?
agpl | 2 | affero | (gnu )?affero general public licen[cs]e
agpl | 2 | agpl | (gnu|under the|under) agpl( licen[cs]e)?
gfdl-1.1 | 3 | documentation | gnu free documentation licen[cs]e (version |v )?1 1( or any later version)?
gfdl-1.2 | 3 | documentation | gnu free documentation licen[cs]e (version |v )?1 2( or any later version)?
gfdl-1.3 | 3 | documentation | gnu free documentation licen[cs]e (version |v )?1 3( or any later version)?
gfdl | 2 | documentation,gfdl | (gnu free documentation licen[cs]e|under the gfdl)
mpl-1.0 | 3 | mozilla | mozilla public licen[cs]e (version |v )?1 0
mpl-1.1 | 3 | mozilla | mozilla public licen[cs]e (version |v )?1 1
mpl-2 | 3 | mozilla | mozilla public licen[cs]e (version |v )?2( 0)?
mpl-2 | 4 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2 | 3 | mpl | mpl (version |v )?2( 0)?
mpl | 2 | mozilla | mozilla public licen[cs]e
epl-1 | 3 | eclipse | eclipse public licen[cs]e (version |v )?1( 0)?
epl-2 | 3 | eclipse | eclipse public licen[cs]e (version |v )?2( 0)?
epl-2 | 3 | epl | epl (version |v )?2( 0)?
epl | 2 | eclipse | eclipse public licen[cs]e
edl-1 | 3 | eclipse | eclipse distribution licen[cs]e( (version |v )?1( 0)?)?
cddl-1 | 3 | cddl,distribution | (common development and distribution licen[cs]e|cddl) (version |v )?1 0
cddl-1.1 | 3 | cddl,distribution | (common development and distribution licen[cs]e|cddl) (version |v )?1 1
cddl | 2 | distribution | common development and distribution licen[cs]e
cpl-1 | 3 | common | common public licen[cs]e (version |v )?1( 0)?
cpl | 2 | common | common public licen[cs]e
cpal-1 | 3 | attribution | common public attribution licen[cs]e( (version |v )?1( 0)?)?
ipl-1 | 3 | ibm | ibm public licen[cs]e( (version |v )?1( 0)?)?
eupl-1.1 | 3 | eupl,european | (european union public licen[cs]e|eupl) (version |v )?1 1
eupl-1.2 | 3 | eupl,european | (european union public licen[cs]e|eupl) (version |v )?1 2
eupl | 2 | european | european union public licen[cs]e
osl-3 | 3 | open | open software licen[cs]e (version |v )?3( 0)?
afl-3 | 3 | academic | academic free licen[cs]e (version |v )?3( 0)?
afl | 2 | academic | academic free licen[cs]e
artistic-1 | 3 | artistic | artistic licen[cs]e (version |v )?1( 0)?
artistic-2 | 3 | artistic | artistic licen[cs]e (version |v )?2( 0)?
artistic | 2 | artistic | (clarified )?artistic licen[cs]e
perl | 2 | perl | (under )?the same terms as perl itself
python-2 | 3 | python,psf | (python software foundation|psf) licen[cs]e( agreement)?( (version |v )?2)?
ruby | 2 | ruby | ruby licen[cs]e
php-3 | 3 | php | php licen[cs]e (version |v )?3( 0| 01)?
php | 2 | php | php licen[cs]e
zlib | 4 | origin | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | 2 | zlib | zlib( libpng)? licen[cs]e
libpng-2 | 3 | png,libpng | (png reference library|libpng) licen[cs]e (version |v )?2
libpng | 2 | libpng | libpng licen[cs]e
boost-1 | 3 | boost | boost software licen[cs]e( (version |v )?1( 0)?)?
ms-pl | 3 | microsoft,ms | (microsoft public licen[cs]e|ms pl)
ms-rl | 3 | microsoft,ms | (microsoft reciprocal licen[cs]e|ms rl)
unlicense | 4 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 3 | unlicense | (released |licensed )?under the unlicense
wtfpl-2 | 3 | wtfpl | wtfpl( licen[cs]e)?( (version |v )?2)?
beerware | 2 | beerware,beer | (beerware|beer ware) licen[cs]e
cecill-2.1 | 3 | cecill | cecill( free software licen[cs]e agreement)? (version |v )?2 1
cecill-b | 3 | cecill | (licence |license )?cecill b
cecill-c | 3 | cecill | (licence |license )?cecill c
cecill | 2 | cecill | (licen[cs]e cecill|cecill licen[cs]e)
openssl | 2 | openssl | openssl licen[cs]e
sleepycat | 2 | sleepycat | sleepycat licen[cs]e
postgresql | 2 | postgresql | postgresql licen[cs]e
curl | 2 | curl | curl licen[cs]e
ijg | 2 | jpeg | this software is based in part on the work of the independent jpeg group
unicode | 3 | unicode | unicode( inc)? licen[cs]e agreement( data files and software)?
icu | 2 | icu | icu licen[cs]e
w3c | 2 | w3c | w3c software( and document)?( notice and)? licen[cs]e
ntp | 2 | ntp | ntp licen[cs]e
ncsa | 2 | illinois,ncsa | university of illinois ncsa open source licen[cs]e
vim | 2 | vim | vim licen[cs]e
tcl | 2 | tcl | tcl( tk)? licen[cs]e
qpl-1 | 3 | qpl,q | (q public licen[cs]e|qpl) (version |v )?1( 0)?
nasa-1.3 | 3 | nasa | nasa open source agreement( (version |v )?1 3)?
latex-1.3c | 3 | latex | latex project public licen[cs]e( (version |v )?1 3c?)?
ofl-1.1 | 3 | sil,ofl | sil open font licen[cs]e( (version |v )?1 1)?
ofl-1.1 | 3 | ofl | under the ofl
bitstream-vera | 2 | bitstream | bitstream vera( fonts)? (licen[cs]e|copyright)
upl-1 | 3 | universal | universal permissive licen[cs]e( (version |v )?1( 0)?)?
blueoak-1 | 3 | oak | blue oak model licen[cs]e( 1 0 0)?
mulan-2 | 3 | mulan | mulan psl v2|mulan permissive software licen[cs]e( (version |v )?2)?
bsl-1.1 | 3 | business | business source licen[cs]e( (version |v )?1 1)?
sspl-1 | 3 | sspl,server | (server side public licen[cs]e|sspl)( (version |v )?1)?
elastic-2 | 3 | elastic | elastic licen[cs]e( (version |v )?2( 0)?)?
commons-clause | 3 | commons | commons clause( licen[cs]e)? condition( (version |v )?1( 0)?)?
polyform-noncommercial-1 | 3 | polyform | polyform noncommercial licen[cs]e( 1 0 0)?
openrail | 2 | openrail,rail | (creativeml |bigscience )?(open rail|openrail)( m)?( licen[cs]e)?
llama | 2 | llama | llama( 2| 3| 3 1)? community licen[cs]e( agreement)?
cc0 | 4 | dedicated | the person who associated a work with this deed has dedicated the work to the public domain
cc0 | 3 | cc0 | cc0( 1 0)?( universal)?( public domain dedication)?
cc0 | 3 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain-mark | 3 | creativecommons | creativecommons org publicdomain mark 1 0
cc-by | 3 | cc | cc by( [1-4] [05])?( international| unported)?
cc-by-sa | 3 | cc | cc by sa( [1-4] [05])?( international| unported)?
cc-by-nd | 3 | cc | cc by nd( [1-4] [05])?( international| unported)?
cc-by-nc | 3 | cc | cc by nc( [1-4] [05])?( international| unported)?
cc-by-nc-sa | 3 | cc | cc by nc sa( [1-4] [05])?( international| unported)?
cc-by-nc-nd | 3 | cc | cc by nc nd( [1-4] [05])?( international| unported)?
cc-by | 3 | creativecommons | creativecommons org licenses by( [1-4] [05])?
cc-by-sa | 3 | creativecommons | creativecommons org licenses by sa( [1-4] [05])?
cc-by-nd | 3 | creativecommons | creativecommons org licenses by nd( [1-4] [05])?
cc-by-nc | 3 | creativecommons | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nc-sa | 3 | creativecommons | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc-nd | 3 | creativecommons | creativecommons org licenses by nc nd( [1-4] [05])?
cc-by | 3 | commons | creative commons attribution( [1-4] [05])?( international| unported)?( public)? licen[cs]e
cc-by-sa | 3 | commons | creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( public)? licen[cs]e
cc-by-nd | 3 | commons | creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?( international| unported)?( public)? licen[cs]e
cc-by-nc | 3 | commons | creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( public)? licen[cs]e
cc-by-nc-sa | 3 | commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?( public)? licen[cs]e
cc-by-nc-nd | 3 | commons | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?( international| unported)?( public)? licen[cs]e
cc | 2 | commons | creative commons licen[cs]e
odbl-1 | 3 | odbl,database | (open (data commons open )?database licen[cs]e|odbl)( (version |v )?1( 0)?)?
odc-by-1 | 3 | odc,commons | (open data commons attribution licen[cs]e|odc by)( (version |v )?1( 0)?)?
pddl-1 | 3 | pddl,dedication | (open data commons public domain dedication and licen[cs]e|pddl)( (version |v )?1( 0)?)?
dl-de-by-2 | 3 | datenlizenz,dl | (datenlizenz deutschland namensnennung|dl de by)( version)? 2( 0)?
dl-de-zero-2 | 3 | datenlizenz,dl | (datenlizenz deutschland zero|dl de zero)( version)? 2( 0)?
ogl-3 | 3 | government | open government licen[cs]e( (version |v )?3( 0)?)?
etalab-2 | 3 | ouverte,etalab | licence ouverte( etalab)?( 2 0)?
cdla-permissive | 3 | cdla | cdla permissive( [12] 0)?
cdla-sharing | 3 | cdla | cdla sharing( 1 0)?
public-domain | 2 | domain | (is |are |released |placed |dedicated )?(in|into|to) the public domain
public-domain | 2 | gemeinfrei | (ist|sind) gemeinfrei
public-domain | 2 | dominio | (es|son) de dominio público
public-domain | 2 | domaine | (est|sont) dans le domaine public
proprietary | 3 | proprietary | (this software is )?proprietary and confidential
proprietary | 2 | prohibited | (copying|reproduction|redistribution) (of this \\S+ )?without (prior )?(written )?permission is prohibited
all-rights-reserved | 1 | reserved | all rights reserved
all-rights-reserved | 1 | vorbehalten | alle rechte vorbehalten
all-rights-reserved | 1 | réservés | tous droits réservés
all-rights-reserved | 1 | reservados | todos los derechos reservados
"""

#: Identifiers that a machine-readable tag may name, beside the labels themselves.
TAG = "spdx license identifier "


def _signatures() -> list[Rule]:
    rows = (line.split(" | ", 3) for line in SIGNATURES.strip().splitlines())
    return [Rule(label, int(priority), tuple(words.split(",")), pattern) for label, priority, words, pattern in rows]


def all_rules() -> list[Rule]:
    """The phrases first, then the signatures, then one rule per label for tags such as
    ``SPDX-License-Identifier: GPL-3.0-only``."""
    written = _signatures()
    labels = sorted({r.label for r in written if r.priority > 1})
    tags = [Rule(x, 4, ("spdx",), TAG + " ".join(x.replace(".", " ").replace("-", " ").split()) + "( 0)?( only| or later)?") for x in labels]
    return [*PHRASES, *written, *tags]
