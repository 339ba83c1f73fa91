"""Detect licence names and notices in documents.

A single suffix automaton indexes the words of all templates. Streaming a text through it gives the
longest template match ending at each word. Long matches that are consecutive in both the text and
a template are chained, so a notice is still detected with a name filled in or a clause omitted.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyspan.llm.automata import SuffixAutomaton


class LicenseTemplate(NamedTuple):
    """Text identifying the licence ``label``. Notices may match partially, names only in full."""

    label: str
    text: str
    is_notice: bool = False


# Licence names that the report counts separately.
BASE_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Maps the word before "General Public License" in each GNU notice to its label.
GNU_VARIANTS = {"": "gpl", "Lesser": "lgpl", "Library": "lgpl", "Affero": "agpl"}

# Other names of public licences, and the standard notices that those licences ask authors to use.
TEMPLATES = (
    *BASE_NAMES,
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", "Library General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("zlib", "zlib License"),
    LicenseTemplate("bsl", "Boost Software License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("cddl", "Common Development and Distribution License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("mpl", "SPDX-License-Identifier: MPL"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
        is_notice=True,
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        is_notice=True,
    ),
    *(
        LicenseTemplate(
            label,
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU {variant} General Public License as published by the Free Software
            Foundation, either version 3 of the License, or (at your option) any later version.""",
            is_notice=True,
        )
        for variant, label in GNU_VARIANTS.items()
    ),
    LicenseTemplate(
        "gfdl",
        """Permission is granted to copy, distribute and/or modify this document under the terms of
        the GNU Free Documentation License, Version 1.3 or any later version published by the Free
        Software Foundation""",
        is_notice=True,
    ),
    LicenseTemplate(
        "mpl",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at""",
        is_notice=True,
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        is_notice=True,
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        is_notice=True,
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        is_notice=True,
    ),
    LicenseTemplate(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: 1. The origin of this software must not be misrepresented""",
        is_notice=True,
    ),
    LicenseTemplate(
        "bsl",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a
        copy of the software and accompanying documentation covered by this license (the "Software")
        to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare
        derivative works of the Software""",
        is_notice=True,
    ),
    LicenseTemplate(
        "cc0",
        """Certain owners wish to permanently relinquish those rights to a Work for the purpose of
        contributing to a commons of creative, cultural and scientific works""",
        is_notice=True,
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
        is_notice=True,
    ),
)

NAME_SCORE = 0.5

# Table for bytes.translate: lowercases A-Z and replaces non-alphanumeric ASCII with a space.
BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

SPAN_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "is_notice": pa.bool_(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "coverage": pa.float64(),
    }
)
FINDINGS_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


@dataclass
class MatchChain:
    """Matches against one template that occur in the same order in the text and the template."""

    template: int
    start: int
    end: int
    template_end: int
    covered: int


class TemplateMatcher:
    """Finds the spans of a tokenized text that match licence templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        template_words = [
            template.text.encode().translate(BYTE_NORMALIZATION_TABLE).split()
            for template in templates
        ]
        if not template_words or not all(template_words):
            raise ValueError("there must be templates, and each needs a word")
        self.templates = templates
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.sizes = [len(words) for words in template_words]
        self.min_matches = [
            min(min_match, size) if template.is_notice else size
            for template, size in zip(templates, self.sizes)
        ]
        self.automaton = SuffixAutomaton(template_words)

        # Map each state to the (template index, end) positions where its substrings occur.
        self.places = defaultdict(list)
        for template_idx, states in enumerate(self.automaton.prefix_states):
            for end, state in enumerate(states, 1):
                while state:
                    self.places[state].append((template_idx, end))
                    state = self.automaton.link[state]

    def matching_statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` of the longest match ending at each word, if long enough."""
        transitions = self.automaton.moves
        suffix_links = self.automaton.link
        max_lengths = self.automaton.length
        min_length = min(self.min_matches)
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, 0)
            if state:
                length += 1
                if length >= min_length:
                    yield end, length, state

    def long_matches(self, words: list[bytes]) -> list[MatchChain]:
        """Return the maximal matches in text order, each as a single-match chain."""
        matches = {}
        for end, length, state in self.matching_statistics(words):
            # Follow suffix links to find shorter matches in other templates, masked by the longest.
            match_lengths = {}
            while state:
                for position in self.places[state]:
                    match_lengths.setdefault(position, length)
                state = self.automaton.link[state]
                length = self.automaton.length[state]
            for (template_idx, template_end), length in match_lengths.items():
                if length >= self.min_matches[template_idx]:
                    match = MatchChain(
                        template_idx, end - length, end, template_end, length
                    )
                    matches[match.start, template_idx, template_end - length] = match
        return [matches[key] for key in sorted(matches)]

    def chain_notices(self, matches: list[MatchChain]) -> list[MatchChain]:
        """Append each match to the best chain within ``max_gap`` words, or start a new chain."""
        chains, active_chains = [], defaultdict(list)
        for match in matches:
            nearby_chains = [
                c
                for c in active_chains[match.template]
                if match.start - c.end <= self.max_gap
            ]
            active_chains[match.template] = nearby_chains
            earliest_end = match.template_end - match.covered - self.max_gap
            candidates = [
                chain
                for chain in nearby_chains
                if chain.end < match.end
                and earliest_end <= chain.template_end < match.template_end
            ]
            if candidates:
                chain = max(candidates, key=lambda chain: chain.covered)
                chain.covered += min(
                    match.covered,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                chain.end, chain.template_end = match.end, match.template_end
            else:
                nearby_chains.append(match)
                chains.append(match)
        return chains

    def coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]

    def spans(self, words: list[bytes]) -> list[dict]:
        name_matches, notice_matches = [], []
        for match in self.long_matches(words):
            (
                notice_matches
                if self.templates[match.template].is_notice
                else name_matches
            ).append(match)

        # Related licences share most of their notice text, so keep only the best overlapping chain.
        notices = []
        for chain in self.chain_notices(notice_matches):
            if self.coverage(chain) < self.min_coverage:
                continue
            if notices and notices[-1].end > (chain.start + chain.end) / 2:
                chain = max(
                    notices.pop(), chain, key=lambda c: (c.covered, self.coverage(c))
                )
            notices.append(chain)

        return [
            {
                "template": chain.template,
                "label": self.templates[chain.template].label,
                "is_notice": self.templates[chain.template].is_notice,
                "first_word": chain.start,
                "end_word": chain.end,
                "coverage": self.coverage(chain),
            }
            for chain in sorted(
                name_matches + notices, key=lambda chain: (chain.start, chain.template)
            )
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan ``text`` and add ``n_words``, ``spans``, ``labels`` and ``score`` without a shuffle.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span holds
    a template index and the word range from ``first_word`` to ``end_word`` (exclusive). A notice
    requires ``min_coverage`` of its words to be in matches of at least ``min_match`` words, at most
    ``max_gap`` words apart. If overlapping notices tie, the earlier one is kept. ``labels`` is
    sorted and deduplicated. ``score`` is the highest span score: the coverage for a notice, or 0.5
    for a name.

    Rows are scanned independently, regardless of id. Null or empty text has no words, spans or
    labels, and scores 0. Long texts are never truncated. Existing columns with the output names
    are overwritten, and empty input produces empty output.
    """
    matcher = TemplateMatcher(templates, min_match, max_gap, min_coverage)

    @F.arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = []
        for text in texts.to_pylist():
            words = text.translate(BYTE_NORMALIZATION_TABLE).split()
            findings.append({"n_words": len(words), "spans": matcher.spans(words)})
        return pa.array(findings, FINDINGS_TYPE)

    findings = scan_batch(F.coalesce("text", F.lit("")).cast("binary"))
    scanned_docs = docs.drop("n_words", "spans").select(
        "*", F.inline(F.array(findings))
    )
    span_scores = F.transform(
        "spans",
        lambda span: F.when(span["is_notice"], span["coverage"]).otherwise(NAME_SCORE),
    )
    return scanned_docs.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("spans.label")),
            "score": F.coalesce(F.array_max(span_scores), F.lit(0.0)),
        }
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and the positions of its MIT, Apache and GPL mentions."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scanned_docs = scan_licenses(docs).withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(BASE_NAMES))
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
