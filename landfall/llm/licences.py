"""Licence texts and notices in documents, found by the digest of their normal form.

Case, punctuation, white space, copyright lines and equivalent spellings do
not change what a licence says, so they are normalised away; what remains is
hashed and looked up among the digests of known licences. The whole text is
looked up, and each of its lines for the one-line notices that authors put
at the head or foot of a text.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names under which a notice may refer to a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
}
NOTICES = (
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "Distributed under the {}", "Available under the {}", "Published under the {}",
    "This work is licensed under {}", "This work is licensed under the {}",
    "This project is licensed under the {}", "This text is licensed under the {}",
    "License: {}", "SPDX-License-Identifier: {}",
)
#: Every known text and notice holds one of these in any case; other documents need no normal form.
MARKERS = ("licen", "under", "permi")
#: Pattern and replacement, in this order, on lower-cased text; each keeps the lines apart.
EQUIVALENT = (
    (r"(?m)^[^\p{L}\p{N}\n]*(copyright\b|\(c\)|©|all rights reserved)(?=[^\n]*(\d{4}|[<\[{]|©|\(c\)|reserved))[^\n]*$", ""),
    (r"\blicence", "license"),
    (r"\bsub-?licen[sc]", "sublicens"),
    (r"\bnon-?infringement", "noninfringement"),
    (r"\b(and/or|&)", "and or"),
    (r"\bversion\s+(?=\d)|\bv\.?(?=\d)", ""),
    (r"(?<=\d)\.0\b", ""),
    (r"https?://(www\.)?", ""),
    (r"[^\p{L}\p{N}\n]+", " "),
    (r"(?m)^ +| +$", ""),
)


def normal_form(text: Column) -> Column:
    """Lower-case words, one space apart, in the lines of the text."""
    text = F.lower(text)
    for pattern, new in EQUIVALENT:
        text = F.regexp_replace(text, F.lit(pattern), F.lit(new))
    return text


def _whole(normal: Column) -> Column:
    return F.btrim(F.regexp_replace(normal, r"\s+", " "))


def _editions(text: str) -> set[str]:
    """A text is as well known without its title, and without the advice on its use that follows the terms."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return {part for whole in (text, terms + end, terms) for part in (whole, whole.split("\n\n", 1)[1])}


def known_licences(spark: SparkSession) -> DataFrame:
    """(digest, licence, form) of the known texts and notices: some hundred rows."""
    folder = files(__package__) / "licences"
    texts = [(f.name.removesuffix(".txt"), "text", text) for f in folder.iterdir() if f.name.endswith(".txt") for text in _editions(f.read_text(encoding="utf-8"))]
    notices = [(name, "notice", notice.format(alias)) for name, aliases in NAMES.items() for alias in aliases for notice in NOTICES]
    known = spark.createDataFrame(texts + notices, "licence string, form string, text string")
    return known.select(F.sha2(_whole(normal_form(F.col("text"))), 256).alias("digest"), "licence", "form").groupBy("digest").agg(F.min("licence").alias("licence"), F.min("form").alias("form"))


def licensed_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each known licence text or notice in `docs` (doc_id, text): doc_id, licence, form, line.

    `line` counts from 0 and is null where the document as a whole is the
    licence. Documents without one, null and empty texts give no row;
    repeated rows give repeated results. Further columns are not read.
    `known` has digest, licence and form of texts that hold one of MARKERS.
    """
    marked = " or ".join(f"contains(lower(text), '{m}')" for m in MARKERS)
    normal = docs.where("text <> ''").where(marked).select("doc_id", normal_form(F.col("text").cast("string")).alias("normal"))
    parts = normal.select("doc_id", F.posexplode(F.concat(F.array(_whole(F.col("normal"))), F.split("normal", "\n"))).alias("at", "part")).where("part <> ''")
    found = parts.select("doc_id", F.when(F.col("at") > 0, F.col("at") - 1).alias("line"), F.sha2("part", 256).alias("digest")).join(known, "digest")
    # A document of one line is listed once, as a whole.
    return found.where("form = 'notice' or line is null").where("not (form = 'notice' and line is null)").select("doc_id", "licence", "form", "line")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licence texts and notices in every document."""
    return licensed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licences(spark))
