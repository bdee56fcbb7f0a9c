"""Licence statements in documents: known sentences become identifiers, and ordered rules name the licence.

Everything runs inside one projection of Spark expressions: no shuffle, no join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.tables import let

# Passages of public licence texts and notices, by identifier.  Names of holders and products stand outside them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following",
    "bsd-endorse": "be used to endorse or promote products derived from this software without specific prior written "
                   "permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                   "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                   "copies",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-title": "Creative Commons Legal Code CC0 1.0 Universal",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
}

# Licences by the identifiers that state them, in this order.  The first rules are the most specific:
# identifiers used by a rule are gone for those after it.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-name"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
]

# Names of licences as patterns over normalised text.  They count in statements such as "released under the ... License".
_NAMES = {
    "mit-name": "(?:mit|expat)(?: expat| mit)?",
    "apache-name": "(?:apache software|apache)(?: license)?(?: apache)? (?:version |v ?)?2(?: 0)?",
    "bsd2-name": "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd3-name": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "isc-name": "isc",
    "zlib-name": "zlib",
    "boost-name": "(?:boost software license|bsl)(?: version)? 1 0",
    "mpl-name": "(?:mozilla public license|mpl)(?: mpl)? (?:version |v ?)?2(?: 0)?",
    "epl-name": "(?:eclipse public license|epl)(?: version| v)? 2 0",
    "unlicense-name": "unlicense",
    "cc0-name": "(?:creative commons )?(?:cc0|zero)(?: v?1 0)?(?: universal)?(?: public domain dedication)?",
}
RULES += [(licence, [name]) for licence, name in [
    ("BSD-2-Clause", "bsd2-name"), ("BSD-3-Clause", "bsd3-name"), ("ISC", "isc-name"), ("Zlib", "zlib-name"),
    ("BSL-1.0", "boost-name"), ("MPL-2.0", "mpl-name"), ("EPL-2.0", "epl-name"), ("Unlicense", "unlicense-name"),
    ("CC0-1.0", "cc0-name")]]

# Passages as patterns over normalised text.
_PASSAGES = {name: re.sub("[^a-z0-9]+", " ", text.lower()).strip() for name, text in SENTENCES.items()}

_LATER = "(?: or(?: at your option)?(?: any)? (?:later|newer|greater|above)(?: versions?)?)"
for _licence, _key, _kind, _short, _version, _date in [
    ("GPL-2.0", "gpl2", "general", "gpl", "2", "june 1991"),
    ("GPL-3.0", "gpl3", "general", "gpl", "3", "29 june 2007"),
    ("LGPL-2.0", "lgpl2", "(?:library|lesser) general", "lgpl", "2", "june 1991"),
    ("LGPL-2.1", "lgpl21", "(?:lesser|library) general", "lgpl", "2 1", "february 1999"),
    ("LGPL-3.0", "lgpl3", "lesser general", "lgpl", "3", "29 june 2007"),
    ("AGPL-3.0", "agpl3", "affero general", "agpl", "3", "19 november 2007"),
]:
    _full = f"gnu {_kind} public license"
    _number = f"(?:version |v ?)?{_version}(?: 0)?(?! [0-9])"
    _name = f"(?:(?:{_full}|(?:gnu )?{_short})(?: {_short})? ?{_number}|{_number} of the {_full})"
    _published = "as published by the free software foundation"
    _PASSAGES |= {
        f"{_key}-title": f"{_full} version {_version} {_date}",
        f"{_key}-free": f"{_full}(?: {_short})? {_published} (?:either )?{_number}(?: of the license)?{_LATER}",
        f"{_key}-only": f"{_full}(?: {_short})? (?:{_published} {_number}|{_number} (?:only )?{_published})",
    }
    _NAMES |= {f"{_key}-later": _name + _LATER, f"{_key}-work": f"{_name}(?: only)?"}
    # The full texts end with a sample notice, which belongs to them.
    RULES += [(_licence, [f"{_key}-title", f"{_key}-free"]), (_licence, [f"{_key}-title"]),
              (f"{_licence}-or-later", [f"{_key}-free"]), (f"{_licence}-or-later", [f"{_key}-later"]),
              (_licence, [f"{_key}-only"]), (_licence, [f"{_key}-work"])]

for _short, _long in [
    ("by", "attribution"), ("by sa", "attribution share ?alike"), ("by nc", "attribution non ?commercial"),
    ("by nd", "attribution no ?deriv(?:ative)?s"), ("by nc sa", "attribution non ?commercial share ?alike"),
    ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
]:
    for _version, _where in (("4 0", "international"), ("3 0", "unported")):
        _key = f"cc-{_short.replace(' ', '-')}" + ("" if _version == "4 0" else "-3")
        _PASSAGES[f"{_key}-text"] = f"of this creative commons {_long} {_version} {_where} public license"
        _NAMES[f"{_key}-short"] = f"(?:(?:creative commons )?cc {_short}|creative commons {_long}) {_version}(?: {_where})?(?: public)?"
        RULES += [(f"CC-{_short.replace(' ', '-').upper()}-{_version.replace(' ', '.')}", [f"{_key}-{end}"])
                  for end in ("text", "short")]
RULES.append(("All-Rights-Reserved", ["all-rights"]))

# What stands before a licence's name in a statement, such as "This project is licensed under the" or "License:".
_UNDER = (
    "(?:(?!(?:if|unless|whether|until|not|no|nothing|none) )(?:[a-z0-9]+ ){1,5}?(?:is|are) )?(?:also |dual )*+"
    "(?:(?:licensed|released|distributed|published|available|provided|offered|shared)(?: and (?:licensed|released|distributed))?"
    " under|(?:covered|governed) by) (?:either (?:of )?)?(?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
    "|(?:spdx )?licen[sc]e(?: identifier)? ")
# Repeated groups keep what they matched (``*+``): otherwise each repetition would take room on the stack.
# A further licence directly after one that was found.
_NEXT = " (?:licen[sc]es? )?(?:and |or )++(?:the )?"
_LICENCE = "(?: (?:public )?licen[sc]es?)?"
# What may follow a statement.
_AFTER = "(?=\n| (?:and|or|see|with|the license|you|copyright|which|as|for details|in the) )"


def _pattern(text: str) -> str:
    """Any space may be the end of a line or sentence."""
    return text.replace(" ", r"\s")


_NAMED = f"(?:{'|'.join(_NAMES.values())}){_LICENCE}{_AFTER}"
_ALL = _pattern(
    f"(?<= )(?:{'|'.join(_PASSAGES.values())})(?= )|(?<=\n)all rights reserved(?=\n)|(?<=\n)(?:{_UNDER}){_NAMED}|\\G{_NEXT}{_NAMED}")
_EACH = {name: _pattern(f"^(?:{text})$") for name, text in _PASSAGES.items()} | {"all-rights": _pattern("^all rights reserved$")} | {
    name: _pattern(f"^(?:{_UNDER}|{_NEXT})(?:{text}){_LICENCE}$") for name, text in _NAMES.items()}
# Every passage and statement holds one of these; other texts are not searched.
_HINT = r"licen[sc]|permi(?:ssion|tted)|redistribution|reserved|advertising|domain|waived|cc0|\bunder\b|governed|covered"


def _normalised(text: Column) -> Column:
    """Lower-case words; a line feed stands for the end of a line or sentence, comment marks are gone."""
    text = F.regexp_replace(F.concat(F.lit("\n"), text, F.lit("\n")), r"[.!?:;](?=\s)", "\n")
    text = F.regexp_replace(F.regexp_replace(text, r"(?<=[0-9])\+", " or later"), r"[^a-z0-9\n]+", " ")
    return F.regexp_replace(text, r" ?\n[ \n]*+(?:(?:dnl|rem)(?: |(?=\n))[ \n]*+)*+", "\n")


def _identifier(found: Column) -> Column:
    return F.coalesce(*[F.when(found.rlike(pattern), F.lit(name)) for name, pattern in _EACH.items()])


def _named(ids: Column) -> Column:
    """Licences whose rules match, each rule using up its identifiers."""
    left, named = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")), []
    for licence, rule in RULES:
        text = F.lit("<" + "><".join(rule) + ">")
        named.append(F.when(F.contains(left, text), F.lit(licence)))
        left = F.replace(left, text, F.lit("|"))
    # "All rights reserved" also stands above the text of other licences.
    return let(F.array_distinct(F.array_compact(F.array(*named))), lambda found: F.when(
        F.size(found) > 1, F.array_remove(found, "All-Rights-Reserved")).otherwise(found))


def licence_statements(docs: DataFrame) -> DataFrame:
    """Add ``sentence_ids`` and ``licences`` to documents with a ``text`` column.

    Passages of licence texts count wherever they stand.  A statement such as
    "released under the MIT License" must begin a line or sentence.  Case,
    punctuation, line wrapping and comment marks do not matter.
    ``sentence_ids`` lists the identifiers in text order, repeated ones too; a
    rule applies where its identifiers stand side by side in that list.

    NULL and empty texts get empty lists.  Columns of the same names are replaced.
    """
    none = F.array().cast("array<string>")
    lower = F.lower(F.coalesce("text", F.lit("")))
    ids = F.transform(F.regexp_extract_all(_normalised(lower), F.lit(_ALL), F.lit(0)), _identifier)
    found = docs.withColumn("sentence_ids", F.when(lower.rlike(_HINT), ids).otherwise(none))
    return found.withColumn("licences", F.when(F.size("sentence_ids") > 0, let(F.col("sentence_ids"), _named)).otherwise(none))
