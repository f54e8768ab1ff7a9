"""License detection with ordered signature rules.

A rule is a regular expression over the words of a text, with the label it
proves, a confidence and a priority. The rules are passages of licence texts and
file headers (``TEXTS``), and the licences of ``LICENSES`` in each wording of
``WORDINGS`` (several hundred). Most texts are never tried:
a rule runs only where a word of the text begins with its keyword, as a word of
each of its matches does. Of overlapping detections, one that lies inside a detection
of higher priority is suppressed, so "gnu lesser general public license" is not
also reported as the GPL by a looser rule.

Three fixed phrases are always reported as well; suppression leaves them alone.

Every step is an expression on one row: there is no join, shuffle or UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.decontamination import words

# Label, keyword that begins a word of every match, name as a regular expression over lower-case words.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("apache-2.0", "apache", "apache( software)?( license)?( version)? 2( 0)?"),
    ("apache-1.1", "apache", "apache( software)?( license)?( version)? 1 1"),
    ("apache", "apache", "apache( software)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public( license)?( version)? 3( 0)?"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public( license)?( version)? 2 1"),
    ("lgpl", "lesser", "(gnu )?lesser general public"),
    ("agpl-3.0", "affero", "(gnu )?affero general public( license)?( version)? 3( 0)?"),
    ("agpl", "affero", "(gnu )?affero general public"),
    ("gpl-3.0", "general", "(gnu )?general public( license)?( version)? 3( 0)?"),
    ("gpl-2.0", "general", "(gnu )?general public( license)?( version)? 2( 0)?"),
    ("gpl", "general", "(gnu )?general public"),
    ("lgpl-3.0", "lgpl", "(gnu )?lgpl( version)? ?v?3( 0)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl( version)? ?v?2 1"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("agpl-3.0", "agpl", "(gnu )?agpl( version)? ?v?3( 0)?"),
    ("agpl", "agpl", "(gnu )?agpl"),
    ("gpl-3.0", "gpl", "(gnu )?gpl( version)? ?v?3( 0)?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl( version)? ?v?2( 0)?"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("gfdl", "gnu", "gnu free documentation"),
    ("bsd-2-clause", "bsd", "(simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd", "bsd", "bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "(zlib|zlib libpng)"),
    ("mpl-2.0", "mozilla", "mozilla public( license)?( version)? 2( 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public( license)?( version)? 1 1"),
    ("mpl-2.0", "mpl", "mpl 2( 0)?"),
    ("epl-2.0", "eclipse", "eclipse public( license)?( version)? 2( 0)?"),
    ("epl-1.0", "eclipse", "eclipse public( license)?( version)? 1( 0)?"),
    ("cddl", "distribution", "common development and distribution"),
    ("eupl", "european", "european union public"),
    ("bsl-1.0", "boost", "boost software"),
    ("artistic-2.0", "artistic", "artistic( license)? 2( 0)?"),
    ("artistic", "artistic", "artistic"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("ofl-1.1", "font", "(sil )?open font"),
    ("psf-2.0", "python", "python software foundation"),
    ("postgresql", "postgresql", "postgresql"),
    ("cc0-1.0", "cc0", "(creative commons )?cc0( 1 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd( [1-4] 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa( [1-4] 0)?"),
    ("cc-by-nc", "cc", "cc by nc( [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd( [1-4] 0)?"),
    ("cc-by-sa", "cc", "cc by sa( [1-4] 0)?"),
    ("cc-by", "cc", "cc by( [1-4] 0)?"),
    ("cc-by-nc", "creative", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
]

# Confidence and wording; NAME stands for the licence.
WORDINGS = [
    (1.0, "spdx license identifier NAME"),
    (0.95, "(licensed|released|distributed|published|available|provided|covered) under( the terms of)?( the| an| a)? NAME( license| licence)?"),
    (0.9, "(subject to|governed by|under)( the terms of)? the NAME( license| licence)"),
    (0.9, "NAME (license|licence) (agreement|text|terms|applies)"),
    (0.85, "(license|licence|licensed|licensing)( is)?( the)? NAME( license| licence)?"),
    (0.8, "see the NAME (license|licence)"),
    (0.7, "NAME (license|licence)( version [1-4]( 0| 1)?)?"),
]

# Label, keyword and wording of licence texts and file headers.
TEXTS = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "permission", "permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("apache-2.0", "compliance", "apache license version 2 0( the license)? you may not use this file except in compliance with the license"),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    ("agpl", "affero", "redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("lgpl", "lesser", "redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("gpl", "redistribute", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "copyleft", "the gnu general public license is a free copyleft license for software"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "eclipse", "made available under the terms of the eclipse public license( v)? 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "boost", "boost software license version 1 0 august 17th 2003"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
]

# Rules that name no licence.
GENERAL_RULES = [
    ("all-rights-reserved", "reserved", 0.6, "all rights reserved"),
    ("public-domain", "domain", 0.6, "(dedicated to|released into|placed in|in) the public domain"),
    ("proprietary", "proprietary", 0.5, "proprietary and confidential"),
]

BASE_PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]


def signature_rules() -> list[tuple[int, str, str, float, str]]:
    """(priority, label, keyword, confidence, pattern) of every rule; a smaller priority wins."""
    named = [
        (confidence, label, keyword, wording.replace("NAME", name))
        for confidence, wording in WORDINGS
        for label, keyword, name in LICENSES
    ]
    versions = [(0.75, label, keyword, name) for label, keyword, name in LICENSES if label[-1].isdigit()]
    texts = [(1.0, label, keyword, wording) for label, keyword, wording in TEXTS]
    general = [(confidence, label, keyword, pattern) for label, keyword, confidence, pattern in GENERAL_RULES]
    return [(i, label, keyword, confidence, pattern) for i, (confidence, label, keyword, pattern) in enumerate(texts + named[: -len(LICENSES)] + versions + named[-len(LICENSES) :] + general)]


def _places(line: str, pattern: Column) -> Column:
    """(start, end) in words, from 0, of each match in a line of words with a space before each and one at the end."""
    pattern = F.concat(F.lit(" "), pattern, F.lit("(?= )"))

    def spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    pieces = F.zip_with(F.split(F.col(line), pattern), F.regexp_extract_all(line, pattern, F.lit(0)), lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(
        F.filter(pieces, lambda p: p["hit"].isNotNull()),
        begin,
        lambda a, p: F.struct(
            (a["at"] + spaces(p["gap"]) + spaces(p["hit"])).alias("at"),
            F.concat(
                a["found"],
                F.array(F.struct((a["at"] + spaces(p["gap"])).alias("start"), (a["at"] + spaces(p["gap"]) + spaces(p["hit"])).alias("end"))),
            ).alias("found"),
        ),
        lambda a: a["found"],
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Word counts and detections of every document row.

    Columns: ``doc_id``, ``n_words``, ``base`` (label, start, end of each fixed
    phrase) and ``detections`` (label, priority, confidence, start, end). A null
    or empty text has no words and no detections.
    """
    rules = F.array(
        *[
            F.struct(
                F.lit(i).alias("priority"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                F.lit(confidence).alias("confidence"), F.lit(pattern).alias("pattern"),
            )
            for i, label, keyword, confidence, pattern in signature_rules()
        ]
    )
    docs = documents.select("doc_id", words(F.col("text")).alias("words"))
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    docs = docs.select("doc_id", F.size("words").alias("n_words"), line.alias("line"))
    keywords = F.array(*[F.lit(k) for k in sorted({keyword for _, _, keyword, _, _ in signature_rules()})])
    present = F.filter(keywords, lambda k: F.contains(F.col("line"), F.concat(F.lit(" "), k)))
    docs = docs.select("*", present.alias("keywords"))

    def located(label: Column, priority: Column, confidence: Column, pattern: Column) -> Column:
        return F.transform(
            _places("line", pattern),
            lambda p: F.struct(label.alias("label"), priority.alias("priority"), confidence.alias("confidence"), p["start"].alias("start"), p["end"].alias("end")),
        )

    base = F.concat(*[located(F.lit(label), F.lit(-1), F.lit(0.7), F.lit(phrase)) for label, phrase in BASE_PHRASES])
    # The outer lambda holds the keywords, so they are searched for once and not for every rule.
    tried = F.transform(F.array(F.col("keywords")), lambda ks: F.filter(rules, lambda r: F.array_contains(ks, r["keyword"])))[0]
    found = F.flatten(F.transform(tried, lambda r: located(r["label"], r["priority"], r["confidence"], r["pattern"])))
    docs = docs.select("doc_id", "n_words", base.alias("base"), found.alias("found"))
    inside = F.filter(
        "found",
        lambda d: ~F.exists("found", lambda o: (o["priority"] < d["priority"]) & (o["start"] <= d["start"]) & (o["end"] >= d["end"])),
    )
    return docs.select("doc_id", "n_words", "base", inside.alias("detections"))
