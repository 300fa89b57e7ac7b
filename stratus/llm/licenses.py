"""Licences named in texts, by known sentences and ordered rules over them.

A text is reduced to lower-case words and numbers, with the ends of its lines and
sentences. Known sentences of licence texts are looked for from any of these ends
to any other, so that they can be wrapped or stand next to lines without an end
mark, and turn into identifiers in order. The rules,
longest first, then look for their sequence of identifiers; what a rule has
matched is not there for later ones. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import id_and_text

# Sentences of licence texts and notices, in the reduced form, and their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-as-is",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertise",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-header",
    "licensed under the apache license version 2 0": "apache-line",
    "released under the mit license": "mit-line",
    "licensed under the mit license": "mit-line",
    "this project is licensed under the mit license": "mit-line",
    "licensed under the bsd license": "bsd-line",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "this work is licensed under the gnu general public license version 3": "gpl3-line",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-warranty",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-header",
    "licensed under cc by nc 4 0": "cc-by-nc-line",
    "licensed under cc by 4 0": "cc-by-line",
    "licensed under cc by sa 4 0": "cc-by-sa-line",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-line",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-line",
    "all rights reserved": "all-rights",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation": "gpl2-line",
    "licensed under the gnu general public license version 2": "gpl2-line",
    "this work is licensed under the gnu general public license version 2": "gpl2-line",
    "licensed under the gnu general public license version 3": "gpl3-line",
    "licensed under the gpl version 2": "gpl2-line",
    "licensed under the gpl version 3": "gpl3-line",
    "licensed under the gpl v2": "gpl2-line",
    "licensed under the gpl v3": "gpl3-line",
    "released under the apache license version 2 0": "apache-line",
    "released under the bsd license": "bsd-line",
    "this is free and unencumbered software released into the public domain": "unlicense-text",
    "apache license version 2 0 january 2004": "apache-text",
    "gnu general public license version 3 29 june 2007": "gpl3-text",
    "gnu general public license version 2 june 1991": "gpl2-text",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-text",
    "gnu lesser general public license version 2 1 february 1999": "lgpl21-text",
    "gnu affero general public license version 3 19 november 2007": "agpl3-text",
    "mozilla public license version 2 0": "mpl2-text",
    "eclipse public license v 2 0": "epl2-text",
    "boost software license version 1 0 august 17th 2003": "boost-text",
    "cc0 1 0 universal": "cc0-text",
}
# A condition on using somebody's name, in words of its own: what stands before it is then no complete licence.
OTHER_CONDITION = "other-condition"

# SPDX name and the identifiers that stand for it, one after the other.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD", ["bsd-grant", "bsd-source", "bsd-binary", OTHER_CONDITION]),
    ("BSD", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("GPL-3.0-or-later", ["gpl3-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-later", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-line"]),
    ("MIT", ["mit-line"]),
    ("BSD", ["bsd-line"]),
    ("GPL-3.0-only", ["gpl3-line"]),
    ("GPL-2.0-only", ["gpl2-line"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-line"]),
    ("CC-BY-4.0", ["cc-by-line"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-line"]),
    ("all-rights-reserved", ["all-rights"]),
    ("Unlicense", ["unlicense-text"]),
    ("Apache-2.0", ["apache-text"]),
    ("GPL-3.0", ["gpl3-text"]),
    ("GPL-2.0", ["gpl2-text"]),
    ("LGPL-3.0", ["lgpl3-text"]),
    ("LGPL-2.1", ["lgpl21-text"]),
    ("AGPL-3.0", ["agpl3-text"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("EPL-2.0", ["epl2-text"]),
    ("BSL-1.0", ["boost-text"]),
    ("CC0-1.0", ["cc0-text"]),
]

# Every known sentence has one of these words; texts without them are not cut up.
_HINT = r"(?i)licen[sc]e|permi(ssion|tted)|redistribut|warranty|rights reserved|public domain|\bgpl\b|\bcc0\b"
# Licence tags of source files, such as "SPDX-License-Identifier: MIT OR Apache-2.0".
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([(]*[\w.+-]+(?:[ \t()]+(?:OR|AND|WITH)[ \t()]+[\w.+-]+)*)"
# Whoever the licence names in this clause, it is the same clause.
_HOLDER = r"(neither the names? of)[ \n](?:[^ \n\f]+[ \n]+){1,20}?(nor[ \n]+the[ \n]+names[ \n]+of)[ \n]+(?:its|their|any)(?:[ \n]+other)?[ \n]+(contributors)"
_CONDITION = r"(?<=\f|\f )(?! )(?:(?!neither the name of the copyright|the name of the author may)[^\f]){0,400}?\b(?:endorse|advertis)[^\f]{0,400}+(?=\f|\z)"


# A word follows the one before it on the same line or the next; form feeds part sentences.
_SENTENCE = r"(?<=^|^ |[\n\f]|[\n\f] )(?:(?:%s)(?= ?(?:[\n\f]|\z))|%s)" % ("|".join(s.replace(" ", r"[ \n]++") for s in sorted(SENTENCES, key=len, reverse=True)), _CONDITION)


def _reduced(text: Column) -> Column:
    """Words and numbers, parted by blanks, line feeds where a line ends and form feeds where a sentence does."""
    marked = F.regexp_replace(F.translate(F.lower(text), "\f", " "), r"[.!?:]+(?=\s|$)|\n\s*\n", "\f")
    return F.regexp_replace(F.regexp_replace(marked, r"[^\p{L}\p{N}\n\f]+", " "), _HOLDER, "neither the name of the copyright holder nor the names of its contributors")


def _known(reduced: Column) -> Column:
    """The identifiers of known sentences, in order."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    return F.transform(F.regexp_extract_all(reduced, F.lit(_SENTENCE), F.lit(0)), lambda s: F.coalesce(known[F.regexp_replace(s, r"[ \n]+", " ")], F.lit(OTHER_CONDITION)))


def _tagged(text: Column) -> Column:
    """The licences that tags name, as they write them."""
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), lambda tag: F.split(tag, r"[ \t()]+")))
    return F.filter(named, lambda name: ~F.upper(name).isin("", "OR", "AND", "WITH"))


def _matched(sequence: Column) -> Column:
    """The names of the rules that match, each at most once, and what no rule has used."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" {i} " for i in ids)).alias("ids")) for name, ids in RULES])
    none = F.array().cast("array<string>")
    return F.aggregate(
        rules,
        F.struct(sequence.alias("rest"), none.alias("names")),
        lambda found, rule: F.when(
            F.contains(found["rest"], rule["ids"]),
            F.struct(F.replace(found["rest"], rule["ids"], F.lit("|")).alias("rest"), F.array_union(found["names"], F.array(rule["name"])).alias("names")),
        ).otherwise(found),
    )


def licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, sentences, licenses, unknown`` for every row of ``docs`` (``doc_id``, ``text``).

    ``sentences``: identifiers of the licence sentences found, in order. ``licenses``:
    the licences that the rules see in them, then those that tags name. ``unknown``:
    whether a sentence speaks of a licence that is not known, in a text other than the
    licence itself. A sentence ends at an end mark before white space or
    at a blank line; a known one can also begin and end with a line. Null and empty
    texts have none; repeated rows get equal results.
    """
    none = F.array().cast("array<string>")
    hinted = F.when(F.col("text").rlike(_HINT), F.col("text"))
    untagged = F.regexp_replace(hinted, _TAG, "")
    reduced = id_and_text(docs).select("doc_id", _reduced(untagged).alias("reduced"), F.coalesce(_tagged(hinted), none).alias("tags"))
    found = reduced.select(
        "doc_id", "tags", F.coalesce(_known(F.col("reduced")), none).alias("sentences"),
        F.coalesce(F.regexp_replace("reduced", _SENTENCE, "").rlike("licen[sc]e"), F.lit(False)).alias("unknown"),
    )
    sequence = reduce(F.concat, [F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")])
    by_rule = F.when(F.size("sentences") > 0, _matched(sequence)["names"]).otherwise(none)
    in_full = F.exists("sentences", lambda s: s.endswith("-text"))
    return found.select("doc_id", "sentences", F.array_union(by_rule, "tags").alias("licenses"), (F.col("unknown") & ~in_full).alias("unknown"))
