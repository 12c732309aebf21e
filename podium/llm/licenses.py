"""Find license notices with ordered signature rules, in built-in functions only.

Each license has a signature, and every signature is looked for in several phrasings. Short names count after
an SPDX tag or words like "licensed under", and licenses are also known by typical sentences of their texts.
That gives a few hundred regexes over a text's words. They are gated twice: a document must hold one of a few keywords, and a
regex runs only where the word that opens its phrase stands. Of overlapping detections the longest stays and,
among equals, the one whose rule comes first; a detection inside another is dropped.

A null or empty text has no words, no detections and a score of 0. Rows that repeat a doc_id each get the
findings of all of them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.decontamination import WORD, folded_words

#: Phrases that always count wherever their words stand, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Labels and signatures: regexes over lower-case words, "2.0" being two words. Earlier ones win ties.
SIGNATURES = {
    "agpl-3.0": r"gnu affero general public license( version)? v?3( 0)?", "agpl": r"gnu affero general public license",
    "lgpl-3.0": r"gnu lesser general public license( version)? v?3( 0)?", "lgpl-2.1": r"gnu lesser general public license( version)? v?2 1", "lgpl": r"gnu (lesser|library) general public license",
    "gpl-3.0": r"gnu general public license( version)? v?3( 0)?", "gpl-2.0": r"gnu general public license( version)? v?2( 0)?", "gpl": r"gnu general public license",
    "gfdl": r"gnu free documentation license",
    "apache-2.0": r"apache( software)? license( version)? v?2( 0)?", "apache-1.1": r"apache( software)? license( version)? 1 1", "apache": r"apache( software)? license",
    "mit-0": r"mit no attribution license", "mit": r"mit license", "expat": r"expat license",
    "bsd-2-clause": r"bsd (2|two) clause( simplified)? license", "bsd-3-clause": r"bsd (3|three) clause( new| revised)? license", "0bsd": r"bsd zero clause license", "bsd": r"bsd( style)? license",
    "mpl-2.0": r"mozilla public license( version)? v?2( 0)?", "mpl-1.1": r"mozilla public license( version)? 1 1", "mpl": r"mozilla public license",
    "epl-2.0": r"eclipse public license( version)? v?2( 0)?", "epl-1.0": r"eclipse public license( version)? v?1( 0)?", "eupl-1.2": r"european union public licen[cs]e( version)? 1 2",
    "cddl-1.0": r"common development and distribution license", "cpl-1.0": r"common public license", "isc": r"isc license", "zlib": r"zlib license", "libpng": r"libpng license",
    "bsl-1.0": r"boost software license", "artistic-2.0": r"artistic license( version)? 2( 0)?", "artistic": r"artistic license", "psf-2.0": r"python software foundation license",
    "unlicense": r"unlicense", "wtfpl": r"wtfpl", "ofl-1.1": r"sil open font license", "ms-pl": r"microsoft public license", "ms-rl": r"microsoft reciprocal license",
    "odbl": r"open database license", "odc-by": r"open data commons attribution license", "pddl": r"public domain dedication and license",
    "cc0-1.0": r"cc0( 1 0)?", "cc-by-nc-nd-4.0": r"cc by nc nd 4 0", "cc-by-nc-sa-4.0": r"cc by nc sa 4 0", "cc-by-nc-4.0": r"cc by nc 4 0", "cc-by-nd-4.0": r"cc by nd 4 0",
    "cc-by-sa-4.0": r"cc by sa 4 0", "cc-by-sa-3.0": r"cc by sa 3 0", "cc-by-4.0": r"cc by 4 0", "cc-by-3.0": r"cc by 3 0", "cc-by-nc-nd": r"cc by nc nd", "cc-by-nc-sa": r"cc by nc sa",
    "cc-by-nc": r"cc by nc", "cc-by-nd": r"cc by nd", "cc-by-sa": r"cc by sa",
    "creative-commons": r"creative commons( [a-z]+){0,6} licen[cs]e", "openrail": r"openrail( m)? license", "llama": r"llama( [23])? community license", "proprietary": r"proprietary license",
}
#: How a notice may introduce a signature, with the certainty of a notice of that form.
FORMS = [
    (r"spdx license identifier ", 1.0),
    (r"(licensed|released|distributed|published|available) under (an? |the )?(terms of (an? |the )?)?", 0.95),
    (r"(covered|governed) by (an? |the )?(terms of (an? |the )?)?", 0.9),
    (r"subject to (an? |the )?(terms of (an? |the )?)?", 0.85),
    (r"", 0.6),
]
#: Labels and short names, SPDX identifiers among them, which count only behind one of :data:`NAME_FORMS`.
NAMES = {
    "agpl-3.0": r"agpl ?v?3( 0)?( only| or later)?", "agpl": r"agpl", "lgpl-3.0": r"lgpl ?v?3( 0)?( only| or later)?", "lgpl-2.1": r"lgpl ?v?2 1( only| or later)?", "lgpl-2.0": r"lgpl ?v?2( 0)?( only| or later)?", "lgpl": r"lgpl",
    "gpl-3.0": r"gpl ?v?3( 0)?( only| or later)?", "gpl-2.0": r"gpl ?v?2( 0)?( only| or later)?", "gpl-1.0": r"gpl ?v?1( 0)?( only| or later)?", "gpl": r"(gnu )?gpl", "gfdl": r"gfdl( 1 [123])?( only| or later)?",
    "apache-2.0": r"apache ?v?2( 0)?", "apache-1.1": r"apache 1 1", "apache": r"apache", "mit-0": r"mit 0", "mit": r"mit", "isc": r"isc", "zlib": r"zlib", "libpng": r"libpng( 2 0)?",
    "bsd-2-clause": r"bsd 2 clause", "bsd-3-clause": r"bsd 3 clause", "bsd-4-clause": r"bsd 4 clause", "0bsd": r"0bsd", "bsd": r"bsd", "mpl-2.0": r"mpl ?v?2( 0)?", "mpl-1.1": r"mpl 1 1", "mpl": r"mpl",
    "epl-2.0": r"epl ?v?2( 0)?", "epl-1.0": r"epl ?v?1( 0)?", "eupl-1.2": r"eupl 1 2", "cddl-1.0": r"cddl( 1 0)?", "cpl-1.0": r"cpl 1 0", "bsl-1.0": r"bsl 1 0", "artistic-2.0": r"artistic 2 0", "psf-2.0": r"(psf|python) 2 0",
    "ofl-1.1": r"ofl( 1 1)?", "ms-pl": r"ms pl", "ms-rl": r"ms rl", "odbl": r"odbl( 1 0)?", "odc-by": r"odc by( 1 0)?", "pddl": r"pddl( 1 0)?",
}
NAME_FORMS = [(r"spdx license identifier ", 1.0), (r"(licensed|released|distributed|published|available) under (an? |the )?(terms of (an? |the )?)?", 0.9)]
#: What makes a short name count when it stands behind the name, as in "Apache-2.0 license" or "MIT licensed".
NAME_ENDING = r" licen[cs]ed?"
#: Labels and abbreviations that count anywhere.
ABBREVIATIONS = [("gpl-3.0", r"gplv3( or later)?"), ("gpl-2.0", r"gplv2( or later)?")]
#: Labels and sentences that stand in the texts of licenses, from a word that is rare elsewhere.
SENTENCES = [
    ("bsl-1.0", r"permission is hereby granted free of charge to any person or organization"), ("mit", r"permission is hereby granted free of charge"),
    ("isc", r"permission to use copy modify and (or )?distribute this software for any purpose"), ("bsd", r"redistribution and use in source and binary forms"),
    ("gpl", r"redistribute it and or modify it under the terms of the gnu general public license"), ("zlib", r"altered source versions must be plainly marked"),
    ("unlicense", r"unencumbered software released into the public domain"),
]
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A document without any of these has no detection. Whatever may stand between words is allowed for.
GATE = (rf"(?i)licen[cs]e|gplv[23]|wtfpl|cc0|cc{_GAP}by|permission{_GAP}(is|to)|redistribution{_GAP}and|altered{_GAP}source|unencumbered"
        rf"|(released|distributed|published|available){_GAP}under")
#: Words read from where a phrase opens: more than any rule's longest match.
REACH = 28


def _openings(pattern: str) -> list[str]:
    """Words with which a match of the pattern may open; "gpl ?v?3" also opens with "gplv3" and "gpl3"."""
    first, _, rest = pattern.partition(" ")
    words = re.sub(r"\(.*|\)", "", first).split("|") if not first.startswith("(") else first.strip("()").split("|")
    version = re.match(r"\?v\?(\d)", rest)
    return words + [word + joint + version[1] for word in words for joint in ("v", "") if version]


def rule_table(spark: SparkSession) -> DataFrame:
    """One row for each rule and word that opens it: opening, pattern, label, rank, certainty, phrase (bool)."""
    rows = [(phrase.split()[0], f"^{phrase} ", label, 10_000, 0.6, True) for phrase, label in PHRASES.items()]
    rank = 0
    for form, certainty in FORMS:
        openings = form.split()[0].strip("()").split("|") if form else None
        for label, signature in SIGNATURES.items():
            rank += 1
            rows += [(word, f"^{form}{signature} ", label, rank, certainty, False) for word in openings or [signature.split()[0].split("(")[0]]]
    named = [(form + name, label, certainty) for form, certainty in NAME_FORMS for label, name in NAMES.items()]
    named += [(name.removeprefix("(gnu )?") + NAME_ENDING, label, 0.8) for label, name in NAMES.items()]
    named += [(abbreviation, label, 0.6) for label, abbreviation in ABBREVIATIONS] + [(sentence, label, 0.9) for label, sentence in SENTENCES]
    for pattern, label, certainty in named:
        rank += 1
        rows += [(word, f"^{pattern} ", label, rank, certainty, False) for word in _openings(pattern)]
    return spark.createDataFrame(rows, "opening string, pattern string, label string, rank int, certainty double, phrase boolean")


def find_notices(docs: DataFrame) -> DataFrame:
    """Every detection that stands: doc_id, start and end (in words, end exclusive), label, certainty, phrase.

    Rows with ``phrase`` are the places of :data:`PHRASES`, which nothing suppresses.
    """
    gated = docs.where(F.col("text").rlike(GATE)).select("doc_id", folded_words(F.col("text")).alias("words"))
    rules = F.broadcast(rule_table(docs.sparkSession))
    # keep only what follows each opening word before the join, so that long texts aren't repeated
    openings = sorted({r["opening"] for r in rule_table(docs.sparkSession).select("opening").distinct().collect()})
    at = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.element_at("words", i).isin(openings))
    windows = gated.where(F.size("words") > 0).select("doc_id", "words", F.explode(at).alias("i")).select(
        "doc_id", (F.col("i") - 1).cast("long").alias("start"), F.element_at("words", F.col("i")).alias("opening"), F.concat(F.array_join(F.slice("words", F.col("i"), REACH), " "), F.lit(" ")).alias("window"))
    found = windows.join(rules, "opening").where(F.expr("window rlike pattern"))
    length = F.size(F.split(F.expr("regexp_extract(window, pattern, 0)"), " ")) - 1
    found = found.withColumn("end", F.col("start") + length)
    order = Window.partitionBy("doc_id", "phrase").orderBy("start", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(order) >= F.col("end"), F.lit(False))
    return found.withColumn("inside", inside).where(~F.col("inside") | F.col("phrase")).select("doc_id", "start", "end", "label", "certainty", "phrase")


def label_documents(docs: DataFrame) -> DataFrame:
    """Per document: n_words, the places of the plain phrases, their labels, all labels and a score."""
    phrase = F.col("phrase")
    found = find_notices(docs).groupBy("doc_id").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"), F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("certainty").alias("score"))
    every = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return every.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
