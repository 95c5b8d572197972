"""Find licence notices in documents by diagonal voting.

Templates are short notices. Every pair of neighbouring words in a document is hashed and
joined to the places of the templates that have that pair. Pairs of one notice lie on one
diagonal, the document's place less the template's, and each gives it a vote. Diagonals next
to each other are merged, since a word more or less moves the rest of a notice by one. A span
is then held against its template word pair by word pair: it counts if enough of them stand in
it, among them all that tell the licence from others; a base phrase only if all of it was found.

Everything is a DataFrame expression. Only pairs that some template has reach the shuffle,
with one marker row for each document, which carries its number of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence, with the label of each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of common notices, with the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-permission",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl-terms",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license v3": "gpl-3.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
}
#: Word pairs that tell a licence from others of like wording. A notice's span must hold all of these that the notice has.
DECISIVE = {"by nc", "by sa", "version 2", "version 3", "license v3", "gnu general", "the mozilla", "of this"}
#: Share of a notice's word pairs that its span must hold.
LEAST_SHARE = 0.75
#: Diagonals merged into one span lie at most so far apart.
MOST_SHIFT = 1
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _template_pairs(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """Template number, label, whether it is a base phrase, numbers of pairs and of decisive ones, place and pair; first the marker."""
    rows = [(-1, None, False, 1, 0, 0, "")]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = text.split()
        pairs = [" ".join(pair) for pair in zip(words, words[1:])]
        decisive = sum(pair in DECISIVE for pair in pairs)
        rows += [(number, label, number < len(phrases), len(pairs), decisive, place, pair) for place, pair in enumerate(pairs, 1)]
    return rows


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every document.

    Words are runs of letters, digits and non-ASCII characters, in lower case. Returns per row
    ``doc_id``; ``n_words``; ``n_base``, the places where a base phrase stands word for word, with
    ``first_word`` and ``last_word``, their smallest and largest start; ``base_labels`` and ``labels``
    (with those of notices), sorted and joined by commas; and ``score``, the largest share of a
    template that was found, or 0. A notice does not count for another licence that differs in a
    ``DECISIVE`` pair: CC BY-NC-SA is ``cc-by-nc``, and plain CC BY has no label. Null and empty
    texts have no words; repeated rows are scanned each. Only ``doc_id`` and ``text`` are read.
    """
    names = ["template", "label", "base", "pairs", "decisive", "place", "pair"]
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in _template_pairs(phrases, notices)])
    templates = (docs.sparkSession.range(1).select(F.inline(rows)).withColumn("hash", F.xxhash64("pair")).withColumnRenamed("pair", "wanted"))

    words = F.filter(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), _SEPARATORS), lambda w: w != "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    every = texts.select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode(F.array_prepend(pairs, "")).alias("at", "pair"))
    # a few hundred rows of templates
    hits = every.withColumn("hash", F.xxhash64("pair")).join(F.broadcast(templates), "hash").where("pair = wanted")

    of_row, of_template = ["row", "doc_id", "n_words"], ["template", "label", "base", "pairs", "decisive"]
    votes = (hits.select(*of_row, *of_template, "place", "pair", (F.col("at") - F.col("place")).alias("diagonal")).repartition("row")
             .groupBy(*of_row, *of_template, "diagonal")
             .agg(F.count("*").alias("votes"), F.collect_set(F.struct("place", F.col("pair").isin(*DECISIVE).alias("decides"))).alias("places")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MOST_SHIFT, F.lit(True))
    exact = F.when(F.col("base") & (F.col("votes") == F.col("pairs")), F.col("diagonal"))
    spans = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy(*of_row, *of_template, "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("held"),
                  F.count(exact).alias("places"), F.min(exact).alias("first"), F.max(exact).alias("last")))
    share = F.size("held") / F.col("pairs")
    told_apart = F.size(F.filter("held", lambda pair: pair["decides"])) == F.col("decisive")
    found = F.when(F.col("base"), F.col("places") > 0).otherwise((F.col("template") >= 0) & (share >= LEAST_SHARE) & told_apart)

    def labels(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy(*of_row).agg(
        F.sum("places").alias("n_base"), F.min("first").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
        labels(F.col("places") > 0).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
    ).select("doc_id", F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
