"""Detect license notices by template containment (fuzzy) and positional phrase matching (exact).

Text is tokenized on ASCII control characters, spaces and punctuation, with A-Z lowercased. A block
ends at a blank line or at a line that ends a sentence, so a line-wrapped notice stays in one block.
Blocks and templates are compared as sets of word bigrams, so prose that only contains scattered
words from a notice does not match it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cropledger.llm.containment_join import containment_join
from cropledger.llm.frames import ascii_lower, select_id_and_text, materialize

THRESHOLD = 0.85

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?][\p{Punct} \t\r]{0,4}\n)|[ \t\r]*\n)"


class LicenseNotice(NamedTuple):
    """A license label and its notice text. Parts separated by ``...`` need not be adjacent."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        """The words of the notice, tokenized the same way as documents."""
        return re.findall(_WORD_PATTERN, self.text.encode().lower().decode())

    @property
    def pairs(self) -> list[str]:
        """The word bigrams of the notice, with the two words of each in sorted order."""
        parts = (self._replace(text=part).words for part in self.text.split("..."))
        return [" ".join(sorted(pair)) for words in parts for pair in pairwise(words)]


# Phrases that unambiguously identify a license when their words appear consecutively.
PHRASES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
)

# Common short notices, plus a distinctive sentence from each license's standard header.
TEMPLATES = (
    LicenseNotice("mit", "Released under the MIT License"),
    LicenseNotice("mit", "Licensed under the MIT License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseNotice("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice("apache-2", "under the Apache 2.0 License"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseNotice("gpl-2", "GNU General Public License ... version 2"),
    LicenseNotice("gpl-3", "GNU General Public License ... version 3"),
    LicenseNotice("lgpl-2", "GNU Lesser General Public License ... version 2.1"),
    LicenseNotice("lgpl-3", "GNU Lesser General Public License ... version 3"),
    LicenseNotice("agpl-3", "GNU Affero General Public License ... version 3"),
    LicenseNotice(
        "mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseNotice("cc-by", "Licensed under CC BY 4.0"),
    LicenseNotice("cc-by", "Creative Commons Attribution 4.0 International License"),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    LicenseNotice(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    LicenseNotice(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseNotice("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
)


def _find_phrase_matches(words: Column, phrase: LicenseNotice) -> Column:
    """Return the ``start`` and ``label`` of every exact occurrence of the phrase in ``words``."""
    phrase_words = phrase.words
    starts = F.filter(
        sequence(lit(0), size(words)),
        lambda pos: (get(words, pos) == phrase_words[0])
        & (F.slice(words, pos + 1, len(phrase_words)) == lit(phrase_words)),
    )
    label = lit(phrase.label).alias("label")
    matches = transform(
        starts, lambda pos: struct(pos.cast("bigint").alias("start"), label)
    )
    return when(array_contains(words, phrase_words[0]), matches).otherwise(array())


def _extract_text_features(
    texts: DataFrame,
    templates: Sequence[LicenseNotice],
    phrases: Sequence[LicenseNotice],
) -> DataFrame:
    """Extract all required features in one pass so that each text is tokenized only once.

    Blocks keep only the bigrams that appear in a template, since no others can add to an overlap.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    bigrams = sorted({pair for template in templates for pair in template.pairs})
    blocks = split(ascii_lower("text"), _BLOCK_END_PATTERN)
    matches = flatten(
        array(
            array(), *(_find_phrase_matches(col("words"), phrase) for phrase in phrases)
        )
    )

    def tokenize(block: Column) -> Column:
        return regexp_extract_all(block, lit(_WORD_PATTERN), 0)

    def extract_template_bigrams(words: Column) -> Column:
        def build_bigram(word: Column, pos: Column) -> Column:
            bigram = concat_ws(" ", sort_array(array(word, get(words, pos + 1))))
            return when(word.isin(vocabulary), bigram)

        return array_distinct(
            F.filter(transform(words, build_bigram), lambda x: x.isin(bigrams))
        )

    return (
        texts.withColumn("text_hash", xxhash64("text"))
        .select("doc_id", "text_hash", transform(blocks, tokenize).alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            "doc_id",
            "text_hash",
            size("words").cast("bigint").alias("n_words"),
            matches.cast("array<struct<start: bigint, label: string>>").alias(
                "phrases"
            ),
            transform("blocks", extract_template_bigrams).alias("blocks"),
        )
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop a match if a better match in the same block covers all of its shared bigrams.

    Related licenses can differ by a single word, so one notice may match several templates. Two
    separate licenses named in the same block are both kept.
    """

    def subsumes(other: Column, match: Column) -> Column:
        covers = size(array_except(match["shared"], other["shared"])) == 0
        is_longer = size(other["shared"]) > size(match["shared"])
        scores_higher = other["containment"] > match["containment"]
        return covers & (
            scores_higher | is_longer & (other["containment"] == match["containment"])
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: subsumes(other, match))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    phrases: Sequence[LicenseNotice] = PHRASES,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for each input row.

    ``phrases`` lists the ``start`` (0-based word offset) and ``label`` of every exact phrase match.
    ``notices`` lists the ``block_no``, ``label`` and ``containment`` of every block that contains
    at least a ``threshold`` fraction of a template's distinct bigrams. Both arrays are sorted, and
    are empty for null or empty text. Rows with duplicate or null ids each get the notices for their
    own text. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    features = _extract_text_features(
        select_id_and_text(docs, id_col, text_col), templates, phrases
    )
    features = materialize(features, "license-outlines")
    doc_key = struct("doc_id", "text_hash")
    blocks = features.select(
        doc_key.alias("found_in"), posexplode("blocks").alias("block_no", "tokens")
    )
    label = get(
        lit([notice.label for notice in templates]).cast("array<string>"), "template"
    )
    notice = struct("block_no", label.alias("label"), "containment")
    notices_by_doc = (
        containment_join(blocks, [template.pairs for template in templates], threshold)
        .groupBy("found_in", "block_no")
        .agg(collect_set(struct("template", "shared", "containment")).alias("matches"))
        .select("found_in", "block_no", inline(_drop_subsumed_matches(col("matches"))))
        .groupBy("found_in")
        .agg(collect_set(notice).alias("found"))
    )
    return features.join(notices_by_doc, doc_key == col("found_in"), "left").select(
        "doc_id",
        "n_words",
        sort_array("phrases").alias("phrases"),
        sort_array(coalesce("found", array())).alias("notices"),
    )
