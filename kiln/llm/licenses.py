"""Licence notices in documents, found by digests of canonical texts.

A document, and each of its lines, is brought into canonical form: lower case, one
spelling for words with several, no copyright notices, titles or item numbers, no punctuation,
single spaces. How a text is wrapped into lines makes no difference.
The digest of an entire canonical text is then looked up among those of known licence
texts and notices in a hash join. All of it is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
    {}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
    THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

# Public licence texts and usual notices, by SPDX identifier.
KNOWN_TEXTS: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        """MIT License
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE.""",
    ),
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_NO_ENDORSEMENT)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

# Digests of the canonical forms of long licence texts, with and without what follows their terms.
KNOWN_DIGESTS: list[tuple[str, str]] = [
    ("Apache-2.0", "1f3d5fd49b8844a8349863ba0cf0411a5284cf99352907c65f8b5b9f0b85337a"),
    ("Apache-2.0", "05cc186916314d3c824c55b441e6e3816c0a95695e8ea452b2dfb1618c15db70"),
    ("Apache-2.0", "7bc55ad8421a5092bf20173dc8490f97ce0bccb806ce7d4f80d385871a079723"),
    ("GPL-1.0-only", "f14d95abf6aaa0e4cc950123d86d7ce9b5fe55a8575ae24ee139929aa4bcffd2"),
    ("GPL-1.0-only", "5e2b76d40db60f39da246e7da6707d31faf14d28eca9cf1f0b1e30b36f7bb8c1"),
    ("GPL-1.0-only", "386dd8e92ed6a189d5dda31b49df8b4c566dbed1e461438d9f4d4cfd2e78abe9"),
    ("GPL-2.0-only", "9f343c66caf8536631ca177cadcfd4456ffa832742384aadc6be1973da327832"),
    ("GPL-2.0-only", "bc0df8e18b050fb3aed2cb6af53b114d270427c03973463edcb7283f7ac17f83"),
    ("GPL-2.0-only", "15fee9a63e15aa443086c8dfc29319bd1db8b2ee655610260f0fcf7551f80315"),
    ("GPL-3.0-only", "0fb0a31de79534de4d8d785f96d091fa3bb3e66fc6d51fc2cfd5d078f40ceeff"),
    ("GPL-3.0-only", "80edfba471ffbc0ca83956046dd6bf8f6a4a5b4cb4f2a41e758762910c0135e5"),
    ("GPL-3.0-only", "0e9220f75b69244fedfc0a91765946b20bd4a4c6a9f7a9e74aef280f2dae6cbd"),
    ("LGPL-2.0-only", "eef490ed4bddd6d3dd8c3ca8d4eb9da61bcc576a6164ab8a547931c1979ecfbf"),
    ("LGPL-2.0-only", "c2095c5fb7759f41243f02db337bc13fda993dadbddb2c7993e4b4cc51b6d2cc"),
    ("LGPL-2.0-only", "b7296a921e73694f778765df16e51d37052157b69e3c1712d76a6fbf97d0ad5b"),
    ("LGPL-2.1-only", "cf5b4d6d51f8b86a99f726d0c048b8076f62864a24c8cfff4fdc28c78e96e4bc"),
    ("LGPL-2.1-only", "73a64e9e74b22406171587c89703b2913f25b9b1305732b34897e095f862eb57"),
    ("LGPL-2.1-only", "53f8e3d4c304bd85a9eada96fd165ce3a872561860d503d9e48dfb7732d4da01"),
    ("LGPL-3.0-only", "2a2d8ea2495136837a4b481ed3f56e2442d452242da604918a16abbf4a26cdb8"),
    ("MPL-1.1", "cf4dd2f141642b519b5c6c6321e2f9242bb98589dacb03e5f812213a0bee2994"),
    ("MPL-1.1", "00a923cd66813e48f7b7365a1ca1f46c178a58a887113fd5570963f00ff7d585"),
    ("MPL-2.0", "ef1d5dcbb38630f2ebf9c3e1a8983784e482fbd5aec8b75b9cf03f8a3d847210"),
    ("MPL-2.0", "6c47b8b29caa338de850073c1b50b33ecfd022a314af289704e97f1bf9637b4e"),
    ("CC0-1.0", "272c08d32e6b6d825dc8ebb4c96115bb6b0592009d2b1d3107af0ef18f2cf2fd"),
    ("GFDL-1.3-only", "1e2202a685d8c54ac731b1d45e75de9d0f5a3fb702e7067c62da308680837a40"),
    ("GFDL-1.3-only", "d8c97186183471d251aaa71a9d0796fc7e6a2f60e371fd38154ccb678f511340"),
]

# Spellings that licence texts use for one another.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "sub-licens": "sublicens",
    "non-commercial": "noncommercial",
    "non-infring": "noninfring",
    "per cent": "percent",
    "creative commons attribution": "cc by",
    "gnu gpl": "gnu general public license",
    "https:": "http:",
    "and/or": "and",
    "copyright owner": "copyright holder",
}


# Titles of short licences, marks of list items, who must not be named in BSD texts, and old addresses of a publisher.
_TITLE_WORD = r"(?:the|mit|expat|isc|x11|bsd|0bsd|zero|two|three|[023]|clause|new|modified|revised|simplified)"
_TITLE = rf"^\W*(?:{_TITLE_WORD}\W+)+license(?:\W+{_TITLE_WORD})*\W*(?=copyright|\(c\)|©|permission|redistribution|$)"
_ITEM = r"(?<=^|\s)[0-9]{1,2}[.)](?=\s+\S)"
_NAMED = r"neither the name of [^.;]{1,200}? nor the names of its"
_ADDRESS = r"(?<=free software foundation)\W+inc\W+[0-9]{2,3} [^;]{1,80}? usa\b"
# A copyright notice goes on to the words with which terms begin.
_NOTICE = (
    r"(?:copyright (?:\(c\)|©)|(?:copyright|\(c\)|©) ?[\[<0-9]).{0,300}?"
    r"(?=everyone is permitted|permission (?:is|to)|redistribution and use|licensed under|released under|this |$)"
)


def canonical(text: Column) -> Column:
    """The canonical form of a whole text or of a single line, however it is wrapped."""
    text = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    text = F.regexp_replace(F.regexp_replace(text, _TITLE, ""), f"{_NOTICE}|all rights reserved", "")
    text = F.regexp_replace(F.regexp_replace(text, _ITEM, ""), _ADDRESS, "")
    text = F.regexp_replace(text, _NAMED, "neither the name of the copyright holder nor the names of its")
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


# Every known text has one of these, so a text or line without any of them needs no canonical form.
_MARKS = ("licen", "permission", "redistribution", "cc0")


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def license_notices(documents: DataFrame, known_texts: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """Per document: ``whole_text`` (the licence it is the text of), and ``licenses``.

    ``documents`` has ``doc_id`` and ``text``. ``licenses`` lists in order, once each, the
    licences whose text or notice the document is or has as a line; it is empty for null
    and empty texts. Rows that share an id get the licences of all of them.
    """
    if unmarked := [name for name, text in known_texts if not any(mark in text.lower() for mark in _MARKS)]:
        raise ValueError(f"known texts need one of the words {_MARKS}: {unmarked}")
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("known")) for name, text in known_texts])
    known = documents.sparkSession.range(0, 1, 1, 1).select(F.inline(rows))
    known = known.select(_digest(F.col("known")).alias("digest"), "license")
    long = F.array(*[F.struct(F.lit(digest).alias("digest"), F.lit(name).alias("license")) for name, digest in KNOWN_DIGESTS])
    known = known.union(documents.sparkSession.range(0, 1, 1, 1).select(F.inline(long))).dropDuplicates(["digest"])
    lines = documents.select("doc_id", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("line", "text"))
    lower = F.lower("text")
    lines = lines.where(reduce(Column.__or__, (F.contains(lower, F.lit(mark)) for mark in _MARKS)))
    # The known texts are a fixed short list, so every task can hold their digests.
    found = lines.select("doc_id", "line", _digest(F.col("text")).alias("digest")).join(F.broadcast(known), "digest")
    found = found.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.max(F.when(F.col("line") == 0, F.col("license"))).alias("whole_text"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
    )
    return documents.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", "whole_text", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document of the ``documents`` table."""
    return license_notices(read_table(spark, tables_dir, "documents"))
