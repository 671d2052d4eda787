"""Licence recognition by sentences, with DataFrame functions only.

Known sentences of licence texts are looked for wherever a sentence or a line starts, and each found gets its identifier. Case,
punctuation, line breaks and comment marks within a sentence do not matter. A document's
sequence of identifiers is then matched against rules, longest first: a rule fires where its identifiers follow one another.
What a rule has used is not used again by a later one.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc0": "Licensed under CC0 1.0.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-copy": "You should have received a copy of the CC0 Public Domain Dedication along with this software.",
    "gpl2-work": "This work is licensed under the GNU General Public License, version 2.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl21-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "rights-reserved": "All rights reserved.",
}
# Licence, and the identifiers that show it in this order. The BSD licences' own copyright line says that all rights are reserved.
RULES = [
    ("BSD-3-Clause", ["rights-reserved", "bsd-grant", "bsd-endorse"]), ("BSD-2-Clause", ["rights-reserved", "bsd-grant"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("MIT", ["mit-grant"]), ("MIT", ["mit-released"]), ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-header"]), ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl-free"]), ("GPL-3.0-only", ["gpl3-work"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]), ("CC-BY-4.0", ["cc-by"]), ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC0-1.0", ["cc0"]), ("CC0-1.0", ["cc0-title"]), ("CC0-1.0", ["cc0-copy"]),
    ("GPL-2.0-only", ["gpl2-work"]), ("GPL-2.0-only", ["gpl2-only"]), ("GPL-2.0-or-later", ["gpl2-free"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]), ("LGPL-3.0-or-later", ["lgpl3-free"]), ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("MPL-2.0", ["mpl2-subject"]), ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-and"]), ("Unlicense", ["unlicense-free"]),
    ("All rights reserved", ["rights-reserved"]),
]
# Every sentence above holds one of these; other texts need no search.
HINTS = ["licens", "permission", "redistribut", "warrant", "cc0", "unencumbered", "reserved"]


def normalised(text: Column) -> Column:
    """Lower case, with single spaces for whatever is neither a letter nor a digit."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def marked(text: Column) -> Column:
    """The text in lower case, with a bar for every line break and every . ! ? : ; before a space, and spaces for other marks."""
    ends = F.regexp_replace(F.replace(F.lower(text), F.lit("|"), F.lit(" ")), r"[.!?:;]+(?=[\s\"')*]|$)|[\r\n]+", "|")
    return F.concat(F.lit("|"), F.regexp_replace(ends, r"[^\p{L}\p{N}|]+", " "), F.lit("|"))


def sentence_pattern() -> str:
    """Any known sentence between two bars of a marked text; bars may also stand between its words, where lines are wrapped."""
    spelled = ["[ |]+".join(re.findall(r"[^\W_]+", sentence.lower())) for sentence in SENTENCES.values()]
    return rf"(?<=\| ?)(?:{'|'.join(spelled)})(?= ?\|)"


def identifiers(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in their order."""
    known = F.create_map(*[x for name, sentence in SENTENCES.items() for x in (normalised(F.lit(sentence)), F.lit(name))])
    return F.transform(F.regexp_extract_all(marked(text), F.lit(sentence_pattern()), F.lit(0)), lambda s: F.try_element_at(known, normalised(s)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, sentences, licenses) for every document: identifiers found, in order, and the distinct licences, by name.

    A null text, or one without a licence sentence, has empty lists. An identifier that no rule uses names no licence.
    """
    hinted = F.coalesce(reduce(Column.__or__, [F.lower("text").contains(h) for h in HINTS]), F.lit(False))
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(hinted, identifiers(F.col("text"))).otherwise(none).alias("sentences"))

    def apply(state: Column, rule: Column) -> Column:
        names = F.when(state["rest"].contains(rule["pattern"]), F.array_append(state["names"], rule["name"])).otherwise(state["names"])
        return F.struct(F.replace(state["rest"], rule["pattern"], F.lit("/")).alias("rest"), names.alias("names"))

    # the sequence as text, every identifier between bars; a rule takes out what it matches
    rest = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(sequence) + "|").alias("pattern")) for name, sequence in RULES])
    matched = F.aggregate(rules, F.struct(rest.alias("rest"), none.alias("names")), apply, lambda state: F.array_sort(F.array_distinct(state["names"])))
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, matched).otherwise(none).alias("licenses"))
