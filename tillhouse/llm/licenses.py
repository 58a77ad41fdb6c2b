"""Detect license notices by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams with the same hash. A
match votes for a diagonal: its document offset minus its template offset. An exact copy of a
template puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to
an adjacent one. Nearby diagonals are therefore merged into spans, and each span is verified by
counting the template words that actually occur in it, in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import row_key, words
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.frames import create_literal_df

# (label, phrase) pairs that identify a license anywhere in a document.
KEY_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, text) pairs for the names and standard notices of common licenses.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    (
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Templates with fewer words than this require an exact match.
_MIN_FUZZY_WORDS = 8

# Fold over the votes in text order, counting words where both the text and the template advance.
_MATCHED_WORDS_SQL = """aggregate(
    filter(votes, vote -> vote.same_words),
    named_struct('text_end', 0, 'template_end', 0, 'matched', 0),
    (seen, vote) -> IF(
        vote.text_end > seen.text_end AND vote.template_end > seen.template_end,
        named_struct(
            'text_end', vote.text_end,
            'template_end', vote.template_end,
            'matched', seen.matched + least(
                width, vote.text_end - seen.text_end, vote.template_end - seen.template_end)),
        seen),
    seen -> seen.matched)"""


def create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]] = KEY_PHRASES + NOTICES
) -> DataFrame:
    """Create a template DataFrame from (label, text) pairs, with ids starting at 0."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    return create_literal_df(
        spark, rows, {"template": "int", "label": "string", "text": "string"}
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    ngram_size: int = 3,
    min_similarity: float = 0.7,
    max_diagonal_gap: int = 6,
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for every row, including duplicates and null ids.

    ``templates`` has a unique ``template`` id, a ``label`` and a ``text``; a template with no words
    never matches. Each match has ``first_word`` and ``end_word`` (zero-based, half-open),
    ``template``, ``label`` and ``similarity``: the matched word count divided by the greater of the
    span and template lengths. Diagonals up to ``max_diagonal_gap`` words apart are merged.
    Templates shorter than eight words must match exactly and are reported once per occurrence.
    Null or empty text has no matches.
    """
    docs = docs.select(
        row_key(col("doc_id"), col("text")).alias("row"),
        words(col("text")).alias("words"),
    )
    votes = _match_ngrams(docs, _build_template_ngrams(templates, ngram_size))
    spans = _filter_by_similarity(
        _merge_diagonals(votes, max_diagonal_gap), min_similarity
    )
    match = struct("first_word", "end_word", "template", "label", "similarity")
    doc_matches = spans.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return (
        docs.selectExpr("row", "bigint(size(words)) AS n_words")
        .join(doc_matches, "row", "left")
        .selectExpr(
            "row.id AS doc_id", "n_words", "coalesce(matches, array()) AS matches"
        )
    )


def _build_template_ngrams(templates: DataFrame, ngram_size: int) -> DataFrame:
    """Explode templates into word n-grams. A template under ``ngram_size`` words is kept whole."""
    return (
        templates.select("template", "label", words(col("text")).alias("words"))
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {ngram_size}) AS width"
        )
        .filter("length > 0")
        .selectExpr("*", "explode(sequence(0, length - width)) AS template_at")
        .withColumn(
            "template_gram",
            expr("concat_ws(' ', slice(words, template_at + 1, width))"),
        )
        .withColumn("gram_hash", xxhash64("template_gram"))
        .drop("words")
    )


def _match_ngrams(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    widths = [
        row.width for row in template_ngrams.select("width").distinct().collect()
    ] or [1]
    ngram_exprs = [
        " || ' ' || ".join(f"get(words, at + {offset})" for offset in range(width))
        for width in sorted(widths)
    ]
    doc_ngrams = (
        docs.selectExpr("row", "words", "posexplode_outer(words) AS (at, word)")
        .selectExpr("row", "at", f"explode(array({', '.join(ngram_exprs)})) AS gram")
        .filter("gram IS NOT NULL")
        .withColumn("gram_hash", xxhash64("gram"))
    )
    return lookup_join(doc_ngrams, template_ngrams, ["gram_hash"], "inner").selectExpr(
        "row",
        "struct(template, label, length, width) AS source",
        "at - template_at AS diagonal",
        """struct(at + width AS text_end, template_at + width AS template_end,
            gram = template_gram AS same_words) AS vote""",
    )


def _merge_diagonals(votes: DataFrame, max_diagonal_gap: int) -> DataFrame:
    """Merge votes on nearby diagonals into spans. All steps reuse a single shuffle by document."""
    diagonals = (
        votes.repartition("row")
        .groupBy("row", "source", "diagonal")
        .agg(collect_set("vote").alias("votes"))
    )
    window = Window.partitionBy("row", "source").orderBy("diagonal")
    allowed_gap = when(
        col("source.length") >= _MIN_FUZZY_WORDS, max_diagonal_gap
    ).otherwise(0)
    is_new_span = col("diagonal") - lag("diagonal").over(window) > allowed_gap
    return (
        diagonals.withColumn("apart", is_new_span)
        .withColumn("span", count_if("apart").over(window))
        .groupBy("row", "source", "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
        .select("row", "source.*", "votes")
    )


def _filter_by_similarity(spans: DataFrame, min_similarity: float) -> DataFrame:
    scored = spans.selectExpr(
        "*",
        "bigint(votes[0].text_end - width) AS first_word",
        "bigint(element_at(votes, -1).text_end) AS end_word",
    ).selectExpr(
        "*",
        f"{_MATCHED_WORDS_SQL} / greatest(length, end_word - first_word) AS similarity",
    )
    threshold = when(col("length") >= _MIN_FUZZY_WORDS, min_similarity).otherwise(1.0)
    return scored.filter(col("similarity") >= threshold)
