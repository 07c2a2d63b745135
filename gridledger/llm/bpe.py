"""Byte-pair encoding of whole texts, sharing the work on common word prefixes."""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from .._shipping import ship_by_value
from .storage import read_table

ship_by_value(__name__)

#: Encoded pieces of text that a task keeps for reuse.
KEPT_PIECES = 400_000
#: Bytes of text that are encoded at once.
BLOCK_BYTES = 1 << 20


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class PrefixEncoder:
    """Encodes words with the merges of a vocabulary file whose words end in a suffix.

    In byte-pair encoding, the tokens of a prefix are those of a shorter prefix and one last
    token, and a token can follow another if encoding the two together gives just these two.
    So the last token of each prefix is all the state that its extensions need.  Sorted
    distinct words are the depth-first order of their trie: the states of the path to the
    current word stay on a stack, and what two words share is computed once.
    """

    def __init__(self, model: str):
        described = json.loads(model)
        self.vocab: dict[str, int] = described["model"]["vocab"]
        self.suffix: str = described["model"]["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.symbols = byte_symbols()
        #: How each token comes about when it is encoded alone: the rank and the two parts of
        #: its last merge, or rank -1 for a single symbol.  Tokens that never come about are left out.
        self.made = {t: m for t in self.vocab if t not in self.special and (m := self._last_merge(t))}
        self.follows: dict[tuple[str, str], bool] = {}
        self.kept: dict[bytes, tuple[int, str, str]] = {}

    def _last_merge(self, token: str) -> tuple[int, str, str] | None:
        ended = token.endswith(self.suffix) and len(token) > len(self.suffix)
        symbols = [*(token[: -len(self.suffix)] if ended else token)]
        symbols[-1] += self.suffix * ended
        last = (-1, "", "")
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                return None
            last = rank, symbols[i], symbols[i + 1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return last

    def _can_follow(self, before: str, token: str) -> bool:
        """Whether encoding the two together gives just these two.

        Their merges are undone from the last to the first.  At each moment the parts that
        met at the border must not have had a merge that was due before the undone one; of
        equal merges, the one further left comes first.
        """
        made, ranks = self.made, self.ranks
        never = limit = len(ranks)
        while ranks.get((before, token), never) >= limit:
            left, right = made[before], made[token]
            if left[0] < 0 and right[0] < 0:
                return True
            if right[0] >= left[0]:
                limit, token = right[0] + 1, right[1]
            else:
                limit, before = left[0], left[2]
        return False

    def encode_words(self, words) -> dict[str, list[str]]:
        """The tokens of each distinct word, written in byte symbols."""
        made, follows, can_follow, ended = self.made, self.follows, self._can_follow, self.suffix
        encoded, path, starts = {}, "", [0]
        for word in sorted(words):
            shared, most, whole = 0, min(len(word), len(starts)) - 1, len(word)
            while shared < most and word[shared] == path[shared]:
                shared += 1
            del starts[shared + 1 :]
            path = word
            # starts[n] is where the last token of the first n symbols starts.
            for end in range(shared + 1, whole + 1):
                for start in range(end - 1, -1, -1):
                    token = word[start:end] if end < whole else word[start:] + ended
                    if token in made:
                        if not start:
                            break
                        pair = word[starts[start] : start], token
                        known = follows.get(pair)
                        if known is None:
                            known = follows[pair] = can_follow(*pair)
                        if known:
                            break
                else:
                    raise ValueError(f"the vocabulary cannot express {word!r}")
                starts.append(start)
            start = starts.pop()
            tokens = [word[start:] + ended]
            while start:
                end, start = start, starts[start]
                tokens.append(word[start:end])
            encoded[word] = tokens[::-1]
        return encoded

    def _words(self, piece: str) -> list[str]:
        """The words of a piece without white space; special tokens stand as they are."""
        found = []
        for part in self.specials.split(piece) if self.specials and "<" in piece else [piece]:
            if part in self.special:
                found.append(part)
                continue
            # Sigma is lowered without regard to its place in the word.
            part = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            own = [part] if part.isalpha() else self.split.findall(part)
            found += own if part.isascii() and part.isprintable() else [w.encode().decode("latin-1").translate(self.symbols) for w in own]
        return found

    def _encode_pieces(self, pieces: set[bytes]) -> dict[bytes, tuple[int, str, str]]:
        special, vocab = self.special, self.vocab
        words = {p: self._words(p.decode()) for p in pieces}
        encoded = self.encode_words({w for own in words.values() for w in own if w not in special})
        parts = {w: (len(t), " ".join([str(vocab[x]) for x in t]), " ".join(t)) for w, t in encoded.items()}
        parts |= {w: (1, str(i), w) for w, i in special.items()}
        return {p: parts[own[0]] if len(own) == 1 else self._joined([parts[w] for w in own]) for p, own in words.items()}

    @staticmethod
    def _joined(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
        parts = [x for x in parts if x[0]]
        if not parts:
            return 0, "", ""
        counts, ids, decoded = zip(*parts)
        return sum(counts), " ".join(ids), " ".join(decoded)

    def encode_texts(self, texts: pa.StringArray) -> tuple[pa.Array, pa.Array, pa.Array]:
        """For each text: the number of tokens, their ids and the decoded text."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        distinct, known = pieces.dictionary.cast(pa.binary()).to_pylist(), self.kept
        new = self._encode_pieces({p for p in distinct if p not in known})
        counts, ids, decoded = zip(*(new.get(p) or known[p] for p in distinct))
        if len(known) + len(new) <= KEPT_PIECES:
            known |= new
        index, starts = pieces.indices.to_numpy(), split.offsets.to_numpy()
        tokens = np.array(counts)[index]
        own = tokens > 0
        places = pa.array(np.append(0, np.cumsum(own))[starts], pa.int32())
        joined = (pc.binary_join(pa.ListArray.from_arrays(places, pa.array(c, pa.string()).take(pa.array(index[own]))), " ") for c in (ids, decoded))
        return pa.array(np.diff(np.append(0, np.cumsum(tokens))[starts]), pa.int64()), *joined


ENCODED = "n_tokens long, ids string, decoded string"


def _encoder_scan(encoder: PrefixEncoder, finish, columns: list[str]):
    def scan(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).fill_null("")
            block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
            starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
            for at, end in zip(starts, [*starts[1:], len(texts)]):
                n, ids, decoded = encoder.encode_texts(texts[at:end])
                yield pa.RecordBatch.from_arrays([*(c[at:end] for c in batch.columns[:-1]), n, finish(ids), finish(decoded)], columns)

    return scan


def _as_is(texts):
    return texts


def _digests(texts):
    return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())


def _run(docs: DataFrame, tokenizer_file: str, finish, schema: str) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = PrefixEncoder(f.read())
    own = [n.split()[0] for n in schema.split(", ")]
    rest = [c for c in docs.columns if c != "text" and c not in own]
    kept = docs.select(*(F.col(f"`{c}`") for c in rest), F.col("text").cast("string").alias("text"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]), schema])
    return kept.mapInArrow(_encoder_scan(encoder, finish, [*rest, *own]), fields)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with each text replaced by ``n_tokens``, its ``ids`` (decimal, joined by one
    space) and the ``decoded`` text.  Null texts count as empty and have no tokens.  A
    column of ``docs`` with one of these three names is replaced."""
    return _run(docs, tokenizer_file, _as_is, ENCODED)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_document_digests(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and its decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return _run(docs, tokenizer_file or tokenizer_path(), _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
