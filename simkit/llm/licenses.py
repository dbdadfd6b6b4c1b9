"""Find licence phrases and notices in documents by diagonal voting.

Every pair of neighbouring words is hashed and joined to the places of the same
pair in known phrases and notices. A pair at word ``p`` of the document and word
``q`` of a template votes for the diagonal ``p - q``, where the template would
begin. A phrase stands where all its pairs vote for one diagonal. Notices may
have words added or left out, which moves the rest to a neighbouring diagonal:
close diagonals are merged, and the span counts if most of the notice is there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simkit.llm.common import ascii_lower

#: Phrases that must stand word by word.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: The words that identify well-known licences, however the sentence around them runs. Any one text of a licence is enough.
NOTICES = {
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "BSD License", "BSD 2-Clause", "BSD 3-Clause",
    ),
    "cc-by-nc": ("CC BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "cc-by-nc-nd": ("CC BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
    "cc-by-nc-sa": ("CC BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "cc-by-sa": ("CC BY-SA", "Attribution-ShareAlike"),
    "gpl-notice": ("GNU General Public License", "GNU GPL", "GPL v3", "GPL v2", "GPL version 3", "GPL version 2"),
    "isc-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "The software is provided \"as is\" and the author disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness. In no event shall the author be liable for "
        "any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, "
        "data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software.",
    ),
    "mit": ("MIT License", "MIT Licence"),
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "mpl-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
}

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last pair of every document, so that each has a row and its number of words is known.
END = -1


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, tuple[str, ...]], slack: int) -> DataFrame:
    """One row per word pair of a template: a few hundred rows at most."""
    rows = [("", 0, False, 0, 0, 1, "", "")]
    texts = [(True, label, text) for label, text in phrases.items()]
    texts += [(False, label, text) for label, several in notices.items() for text in several]
    for number, (base, label, text) in enumerate(texts, 1):
        words = re.findall(WORD, text.lower())
        pairs = len(words) - 1
        # A name of few words stands as it is; only longer texts have words added or left out.
        apart = 0 if base else min(slack, pairs // 4)
        rows += [(label, number, base, apart, at, pairs, a, b) for at, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    table = spark.createDataFrame(
        rows, "label string, template int, base boolean, slack int, at int, pairs int, a string, b string"
    )
    return table.withColumn("hash", F.when(F.col("label") == "", F.lit(END).cast("long")).otherwise(F.xxhash64("a", "b")))


def scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, tuple[str, ...]] = NOTICES,
    least_share: float = 0.8,
    slack: int = 3,
) -> DataFrame:
    """Phrases and notices of every document: one row each, with ``doc_id``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first
    and last start of the places of ``phrases``; ``base_labels`` and ``labels``:
    sorted names of the phrases found, and of notices too; ``score``: the largest
    share of any template found. A notice counts if ``least_share`` of its word
    pairs lie on diagonals at most ``slack`` apart, or less for short ones. Null and empty texts have no
    words and no labels. Repeated rows are scanned one by one.
    """
    templates = _templates(docs.sparkSession, phrases, notices, slack)
    words = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"),
    )
    after = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    # A pair takes its two words along, so that no row carries all words of a text.
    pairs = F.zip_with("words", after, lambda a, b: F.struct(F.xxhash64(a, b).alias("hash"), a.alias("first"), b.alias("second")))
    last = F.struct(F.lit(END).cast("long").alias("hash"), F.lit("").alias("first"), F.lit("").alias("second"))
    same = (F.col("label") == "") | ((F.col("pair.first") == F.col("a")) & (F.col("pair.second") == F.col("b")))
    votes = (
        words.select("doc_id", "row", F.posexplode(F.concat(pairs, F.array(last))).alias("p", "pair"))
        .join(F.broadcast(templates), F.col("pair.hash") == F.col("hash")).where(same)
        .select("doc_id", "row", "label", "template", "base", "slack", "pairs", "at", (F.col("p") - F.col("at")).alias("start"))
    )
    template = ["doc_id", "row", "label", "template", "base", "slack", "pairs"]
    diagonals = votes.groupBy(*template, "start").agg(F.collect_set("at").alias("found"))
    along = Window.partitionBy("row", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > F.col("slack"), F.lit(True))
    spans = (
        diagonals.withColumn("_apart", apart.cast("int"))
        .withColumn("span", F.sum("_apart").over(along))
        .groupBy(*template, "span")
        .agg(F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"))
        .withColumn("share", F.col("n") / F.col("pairs"))
    )
    known = F.col("label") != ""
    base = known & F.col("base") & (F.col("n") == F.col("pairs"))
    named = base | (known & ~F.col("base") & (F.col("share") >= least_share))

    def names(which):
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return (
        spans.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(~known, F.col("start"))).cast("long").alias("n_words"),
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            names(base).alias("base_labels"),
            names(named).alias("labels"),
            F.coalesce(F.max(F.when(named, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
