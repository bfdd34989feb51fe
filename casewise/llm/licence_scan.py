"""Recognising licences from their sentences.

A text is normalised to lower-case words and digits, so line breaks and punctuation do not
matter. Known licence sentences become identifiers in the order they occur, and ordered
rules name the licences whose sequence of identifiers is there. Longer rules come first
and use up their sentences, so a three-clause licence is not also a two-clause one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence sentences by identifier, as normalised text; each is a distinctive part of one sentence.
SENTENCES = {
    "apache-statement": "licensed under the apache license version 2 0",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-statement": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may be used to endorse or promote products derived from this software",
    "gpl3-statement": "licensed under the gnu general public license version 3",
    "gpl2-statement": "licensed under the gnu general public license version 2",
    "gpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "lgpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "version-3-or-later": "either version 3 of the license or at your option any later version",
    "version-2-or-later": "either version 2 of the license or at your option any later version",
    "mpl-statement": "subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-statement": "licensed under cc by nc 4 0",
    "cc-by-sa-statement": "licensed under cc by sa 4 0",
    "cc-by-statement": "licensed under cc by 4 0",
    "cc0-statement": "dedicated to the public domain under cc0 1 0",
    "rights-reserved": "all rights reserved",
}

# Licence name and the sentences that show it, in order; earlier rules take precedence.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-statement", "apache-compliance", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "version-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-redistribute", "version-2-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute", "version-3-or-later"]),
    ("LGPL-2.0-or-later", ["lgpl-redistribute", "version-2-or-later"]),
    ("Apache-2.0", ["apache-statement"]),
    ("MIT", ["mit-statement"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0", ["gpl3-statement"]),
    ("GPL-2.0", ["gpl2-statement"]),
    ("MPL-2.0", ["mpl-statement"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-statement"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-statement"]),
    ("CC-BY-4.0", ["cc-by-statement"]),
    ("CC0-1.0", ["cc0-statement"]),
]

# Copyright notices of licensed texts reserve all rights too, so this names a text only where it stands alone.
NOTICE, PROPRIETARY = "rights-reserved", "Proprietary"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return (doc_id, sentences, licences, unexplained) for every row of ``docs`` (doc_id, text).

    ``sentences`` are the identifiers found, in order and with repeats; ``licences`` the distinct
    names by order of rule; ``unexplained`` the identifiers that no rule used. A text that
    reserves all rights and has no other known sentence is proprietary; beside others, that
    sentence belongs to the copyright notice and changes nothing. A text
    that is NULL, empty or without known sentences has three empty arrays. Rows are
    judged each by itself, whatever their doc_id; other columns are ignored.
    """
    known = "\\b(" + "|".join(sorted(SENTENCES.values(), key=len, reverse=True)) + ")\\b"
    named = F.create_map(*[F.lit(x) for name, text in SENTENCES.items() for x in (text, name)])
    text = F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ")
    hints = F.col("text").rlike("(?i)licen[sc]e|redistribut|permission|endorse|warrant|copyright|cc0|reserved")
    found = F.when(hints, F.transform(F.regexp_extract_all(text, F.lit(known), 1), lambda s: named[s]))
    sentences = F.coalesce(found, F.array().cast("array<string>"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in RULES])
    others = F.array_remove("sentences", NOTICE)
    alone = (F.size("sentences") > 0) & (F.size(others) == 0)
    start = F.struct(F.array_join(F.transform(others, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("left"),
                     F.when(alone, F.array(F.lit(PROPRIETARY))).otherwise(F.array().cast("array<string>")).alias("licences"))
    outcome = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
                 F.array_union(state["licences"], F.array(rule["name"])).alias("licences"))).otherwise(state))
    return (docs.select("doc_id", sentences.alias("sentences")).withColumn("outcome", F.when(F.size("sentences") > 0, outcome))
            .select("doc_id", "sentences", F.coalesce("outcome.licences", F.array().cast("array<string>")).alias("licences"),
                    F.coalesce(F.regexp_extract_all("outcome.left", F.lit("<([^>]+)>"), 1),
                               F.array().cast("array<string>")).alias("unexplained")))


def scan_licences_query(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
