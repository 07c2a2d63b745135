"""Data-quality models over the stored register: carrier imputation, capacity
anomaly scores and operator name matching.  All are group-wise statistics
computed with aggregations and joins; nothing is collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .warehouse import warehouse_for


def impute_energy_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted energy carrier for units that lack one: the most frequent carrier
    among units of the same table and technology (falling back to the table),
    with the share of units supporting the prediction as confidence."""
    wh = warehouse_for(spark, data_dir)
    u = wh.units("EinheitMastrNummer", "Energietraeger", "Technologie")
    known = u.where(F.col("Energietraeger").isNotNull())

    def mode(keys):
        c = known.groupBy(*keys, "Energietraeger").agg(F.count(F.lit(1)).alias("n"))
        tot = F.sum("n").over(Window.partitionBy(*keys))
        best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("n").desc(), "Energietraeger"))
        return c.select(*keys, "Energietraeger", (F.col("n") / tot).alias("share"), best.alias("_r")).where("_r = 1").drop("_r")

    by_tech = mode(["table", "Technologie"]).select(
        "table", "Technologie", F.col("Energietraeger").alias("_e1"), F.col("share").alias("_s1")
    )
    by_table = mode(["table"]).select("table", F.col("Energietraeger").alias("_e2"), F.col("share").alias("_s2"))
    missing = u.where(F.col("Energietraeger").isNull())
    return (
        missing.join(by_tech, ["table", "Technologie"], "left")
        .join(by_table, "table", "left")
        .select(
            "table",
            "EinheitMastrNummer",
            F.coalesce("_e1", "_e2").alias("predicted_energietraeger"),
            F.coalesce("_s1", "_s2").alias("confidence"),
            F.when(F.col("_e1").isNotNull(), "table_technology").when(F.col("_e2").isNotNull(), "table").alias("basis"),
        )
    )


def capacity_anomaly_scores(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of log net capacity within (table, carrier) and within the
    unit's 0.1-degree grid cell, plus a flag for net capacity above gross.  Units
    scoring above ``threshold`` on either scale, or flagged, are returned."""
    wh = warehouse_for(spark, data_dir)
    u = wh.units("EinheitMastrNummer", "Energietraeger", "Nettonennleistung", "Bruttoleistung", "Laengengrad", "Breitengrad")
    u = u.withColumn("_x", F.log1p(F.greatest(F.col("Nettonennleistung").cast("double"), F.lit(0.0)))).withColumn(
        "_located", F.col("Laengengrad").isNotNull() & F.col("Breitengrad").isNotNull()
    ).withColumn(
        # A unit without both coordinates is alone in its cell, so that such units don't share one key.
        "cell",
        F.when(F.col("_located"), F.concat_ws(":", F.floor(F.col("Laengengrad") * 10), F.floor(F.col("Breitengrad") * 10)))
        .otherwise(F.concat(F.lit("-"), F.col("EinheitMastrNummer"))),
    )

    def robust(u, keys, name):
        med = u.where(F.col("_x").isNotNull()).groupBy(*keys).agg(F.percentile_approx("_x", 0.5, 1000).alias("_med"))
        dev = u.join(med, keys).groupBy(*keys).agg(
            F.first("_med").alias(f"_med_{name}"),
            F.percentile_approx(F.abs(F.col("_x") - F.col("_med")), 0.5, 1000).alias(f"_mad_{name}"),
            F.count(F.lit(1)).alias(f"_n_{name}"),
        )
        return dev

    scored = u.join(robust(u, ["table", "Energietraeger"], "type"), ["table", "Energietraeger"], "left").join(
        robust(u.where("_located"), ["cell"], "cell"), "cell", "left"
    )

    def z(name):
        return F.when(
            F.col(f"_mad_{name}") > 0, 0.6745 * (F.col("_x") - F.col(f"_med_{name}")) / F.col(f"_mad_{name}")
        )

    out = scored.select(
        "table",
        "EinheitMastrNummer",
        "Nettonennleistung",
        "Bruttoleistung",
        z("type").alias("type_score"),
        z("cell").alias("neighbour_score"),
        (F.col("Nettonennleistung") > F.col("Bruttoleistung") * 1.001).alias("net_above_gross"),
    )
    return out.where(
        (F.abs("type_score") > threshold) | (F.abs("neighbour_score") > threshold) | F.col("net_above_gross")
    )


# Legal-form words dropped before names are compared.
LEGAL_FORMS = ["gmbh", "ag", "kg", "ohg", "gbr", "ug", "eg", "ev", "se", "co", "mbh", "haftungsbeschraenkt", "und", "cokg"]

#: The same forms with a dot after each letter, as in "e. V.".
DOTTED_FORMS = r"\b(?:" + "|".join(r"\.\s*".join(form) for form in LEGAL_FORMS if len(form) <= 4) + r")\b"


def normalized_name(c: F.Column) -> F.Column:
    """Lower case, umlauts folded, punctuation removed, legal forms dropped, words sorted."""
    s = F.lower(c)
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"), ("&", " und ")):
        s = F.regexp_replace(s, a, b)
    s = F.regexp_replace(s, DOTTED_FORMS, " ")
    s = F.regexp_replace(s, r"[^a-z0-9]+", " ")
    words = F.filter(F.split(F.trim(s), " "), lambda w: (w != "") & ~w.isin(*LEGAL_FORMS))
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def match_names(actors: DataFrame) -> DataFrame:
    """Rows of ``(MastrNummer, Firmenname)`` grouped by normalized name: each actor
    with the group's smallest register number and the group size, for groups of
    two or more.  Groups are formed by one aggregation on the normalized name,
    never by comparing pairs, so a name shared by a third of all actors is still
    one partially aggregated group."""
    named = (
        actors.where(F.col("Firmenname").isNotNull())
        .withColumn("name_key", normalized_name(F.col("Firmenname")))
        .where(F.col("name_key") != "")
    )
    groups = named.groupBy("name_key").agg(
        F.min("MastrNummer").alias("match_group"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") > 1)
    return named.join(groups, "name_key").select("MastrNummer", "Firmenname", "name_key", "match_group", "group_size")


def operator_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market actors that are probably the same company under differently written
    names (see ``match_names``)."""
    wh = warehouse_for(spark, data_dir)
    return match_names(wh.table("Marktakteur").select("MastrNummer", "Firmenname"))
