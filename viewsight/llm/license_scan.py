"""License notices in documents, found by votes for the diagonals on which their words agree with a template.

Short sequences of words are joined to the places they have in the license texts. A match at word i of a
document and word j of a template votes for the diagonal i - j, on which the whole template would stand.
Diagonals next to each other are one place where words were put in or left out. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names of licenses, found only as they are, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences that licenses ask to be quoted, or that are usual for them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "under the terms of the GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
    "subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Creative Commons Attribution": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY-SA 4.0": "cc-by-sa",
    "CC BY-NC 4.0": "cc-by-nc",
    "CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "CC BY-ND 4.0": "cc-by-nd",
    "CC0 1.0": "cc0",
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), BETWEEN_WORDS), "")


def _hashed(words: Column, sizes: list[int]) -> Column:
    """Hashes of the word sequences of each size from every word on, those from one word next to each other."""
    def grams(word: Column, i: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(size), word, *[F.get(words, i + k) for k in range(1, size)]) for size in sizes])

    return F.flatten(F.transform(words, grams))


def find_licenses(docs: DataFrame, templates: dict[str, str] = PHRASES | NOTICES, min_coverage: float = 0.8) -> DataFrame:
    """(doc_id, n_words, licenses) of every document: the places where at least `min_coverage` of a template's words stand in order.

    `templates` maps license texts to labels; it goes to every task, so keep it to some thousands of words. A
    word is a run of letters, digits and characters beyond ASCII; A-Z equals a-z. Words count as found in sequences of three (or all
    of a shorter template), so templates of up to three words are found only whole. In longer ones, one word in
    ten may be put in or left out between the sequences. `licenses` lists (start, end, template, label, n_found) by start: the first word and the end of
    the place, counted from 0, and the number of template words in it. Null texts are empty; other columns of `docs` are ignored.
    Each row is judged by itself, whether its `doc_id` is null or repeated.
    """
    lengths = {text: len(re.split(BETWEEN_WORDS, f" {text.lower()} ")) - 2 for text in templates}
    sizes = sorted({min(GRAM, n) for n in lengths.values() if n})
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"), _words(F.col("text")).alias("words"))

    known = F.array(*[F.struct(F.lit(t).alias("template"), F.lit(label).alias("label"), F.lit(lengths[t]).alias("n")) for t, label in templates.items()])
    known = docs.sparkSession.range(1).select(F.inline(known)).withColumn("template_words", _words(F.col("template")))
    size = F.least("n", F.lit(GRAM))
    index = known.select("*", size.alias("size"), F.posexplode(_hashed(F.col("template_words"), sizes)).alias("at", "hash"))
    place = F.floor(F.col("at") / len(sizes)).cast("int")
    # Each template is found by sequences of its own size only, and not by the shorter ones at its end.
    index = index.where((F.get(F.array(*map(F.lit, sizes)), F.col("at") % len(sizes)) == F.col("size")) & (place + F.col("size") <= F.col("n")))
    index = index.select("template", "label", "n", "size", place.alias("j"), F.slice("template_words", place + 1, F.col("size")).alias("gram"), "hash")

    grams = rows.select("row", "words", F.posexplode(_hashed(F.col("words"), sizes)).alias("at", "hash"))
    same_words = F.slice("words", place + 1, F.col("size")) == F.col("gram")
    hits = grams.join(F.broadcast(index), (grams.hash == index.hash) & same_words).select("row", "template", "label", "n", "size", "j", (place - F.col("j")).alias("diagonal"))

    alignment = ["row", "template", "label", "n", "size"]
    # One document's places are all that a task must hold together.
    votes = hits.repartition("row").groupBy(*alignment, "diagonal").agg(F.collect_set("j").alias("found"))
    before = F.lag("diagonal").over(Window.partitionBy("row", "template").orderBy("diagonal"))
    apart = F.coalesce(F.col("diagonal") - before > F.floor(F.col("n") / 10), F.lit(True)).cast("long")
    votes = votes.withColumn("apart", apart)
    votes = votes.withColumn("place", F.sum("apart").over(Window.partitionBy("row", "template").orderBy("diagonal")))
    places = votes.groupBy(*alignment, "place").agg(
        F.min(F.col("diagonal") + F.array_min("found")).cast("long").alias("start"),
        F.max(F.col("diagonal") + F.array_max("found") + F.col("size")).cast("long").alias("end"),
        F.flatten(F.collect_list("found")).alias("found"),
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("found", lambda j: F.sequence(j, j + F.col("size") - 1)))))
    places = places.withColumn("n_found", covered).where(F.col("n_found") >= min_coverage * F.col("n"))
    found = places.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "template", "label", "n_found"))).alias("licenses"))

    documents = rows.select("row", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast(found.schema["licenses"].dataType)
    return documents.join(found, "row", "left").select("row.doc_id", "n_words", F.coalesce("licenses", none).alias("licenses"))
