"""Find license statements in texts with an ordered list of signature rules.

Licenses are stated by name, by a short name after words such as "licensed under", by an SPDX
identifier, or by their own text; each way has rules of its own.

Texts are compared as words. A rule is a pattern over words with a keyword that must occur
before the pattern is tried, and its place in the list is its priority. Where detections
overlap, one that lies within another gives way; of two in the same place, the earlier
rule stays. Detections of the base phrases always count.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license by themselves, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, keyword, pattern of the license's name in lower-case words), specific names first.
NAMES = [
    ("mit", "mit lic", "mit licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit-0", "mit no", "mit no attribution"),
    ("apache-2", "apache", "apache(?: software)?(?: licen[cs]e)?(?: version)? v?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: licen[cs]e)?(?: version)? 1 1"),
    ("apache", "apache", "apache licen[cs]e"),
    ("agpl-3", "affero", "gnu affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?v?(?:ersion )?3(?: 0)?"),
    ("agpl", "affero", "gnu affero general public licen[cs]e"),
    ("lgpl-3", "lesser", "gnu lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "gnu lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v?(?:ersion )?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?(?:ersion )?2 1"),
    ("lgpl-2", "library general", "gnu library general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lesser", "gnu lesser general public licen[cs]e"),
    ("gpl-3", "general public", "(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "general public", "(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?"),
    ("gpl", "general public", "gnu general public licen[cs]e"),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:simplified|2 clause|two clause) bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd 2", "bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd 3", "bsd 3 clause(?: licen[cs]e)?"),
    ("0bsd", "0bsd", "0bsd(?: licen[cs]e)?"),
    ("0bsd", "zero clause", "zero clause bsd(?: licen[cs]e)?"),
    ("bsd", "bsd lic", "bsd licen[cs]e"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("mpl-2", "mpl", "mpl ?v?(?:ersion )?2(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: version| v)? ?1 2"),
    ("cddl-1", "common development", "common development and distribution licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("cpl-1", "common public", "common public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("isc", "isc lic", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("bsl-1", "boost", "boost software licen[cs]e(?:(?: version| v)? ?1(?: 0)?)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("artistic-2", "artistic", "artistic licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("artistic-1", "artistic", "artistic licen[cs]e(?:(?: version| v)? ?1(?: 0)?)?"),
    ("ofl-1.1", "open font", "(?:sil )?open font licen[cs]e(?:(?: version| v)? ?1 1)?"),
    ("psf-2", "python software", "python software foundation licen[cs]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("php-3", "php lic", "php licen[cs]e(?: version| v)? ?3(?: 01?)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("odbl-1", "open database|open data commons", "open(?: data commons)? database licen[cs]e"),
    ("ogl-3", "open government", "open government licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1", "creative commons", "creative commons zero"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by", "creative commons", "creative commons attribution"),
    ("public-domain", "public domain", "(?:dedicated to|released into|in) the public domain"),
    ("proprietary", "all rights", "all rights reserved"),
]

# Ways to state a license, surest first: the words around its name, and how sure they are.
STATEMENTS = [
    ("(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{}", 1.0),
    ("(?:subject to|governed by|covered by|see) (?:the )?(?:terms of )?(?:the )?{}", 0.9),
    ("{}", 0.7),
]

# SPDX identifiers of each label.
SPDX = {
    "mit": "MIT X11", "mit-0": "MIT-0", "mit-cmu": "MIT-CMU", "mit-feh": "MIT-feh", "mitnfa": "MITNFA",
    "apache-1": "Apache-1.0", "apache-1.1": "Apache-1.1", "apache-2": "Apache-2.0",
    "agpl-1": "AGPL-1.0 AGPL-1.0-only AGPL-1.0-or-later", "agpl-3": "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later",
    "gpl-1": "GPL-1.0 GPL-1.0-only GPL-1.0-or-later", "gpl-2": "GPL-2.0 GPL-2.0-only GPL-2.0-or-later",
    "gpl-3": "GPL-3.0 GPL-3.0-only GPL-3.0-or-later", "lgpl-2": "LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later",
    "lgpl-2.1": "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later", "lgpl-3": "LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later",
    "gfdl": "GFDL-1.1-only GFDL-1.1-or-later GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3-only GFDL-1.3-or-later",
    "0bsd": "0BSD", "bsd-1-clause": "BSD-1-Clause", "bsd-2-clause": "BSD-2-Clause BSD-2-Clause-Views",
    "bsd-2-clause-patent": "BSD-2-Clause-Patent", "bsd-3-clause": "BSD-3-Clause", "bsd-3-clause-clear": "BSD-3-Clause-Clear",
    "bsd-3-clause-lbnl": "BSD-3-Clause-LBNL", "bsd-4-clause": "BSD-4-Clause BSD-4-Clause-UC", "bsd-source-code": "BSD-Source-Code",
    "mpl-1": "MPL-1.0", "mpl-1.1": "MPL-1.1", "mpl-2": "MPL-2.0 MPL-2.0-no-copyleft-exception",
    "epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "eupl-1.1": "EUPL-1.1", "eupl-1.2": "EUPL-1.2",
    "cddl-1": "CDDL-1.0", "cddl-1.1": "CDDL-1.1", "cpl-1": "CPL-1.0", "ipl-1": "IPL-1.0", "isc": "ISC",
    "zlib": "Zlib zlib-acknowledgement", "libpng": "Libpng libpng-2.0", "bsl-1": "BSL-1.0", "busl-1.1": "BUSL-1.1",
    "unlicense": "Unlicense", "wtfpl": "WTFPL", "beerware": "Beerware", "json": "JSON", "ncsa": "NCSA", "hpnd": "HPND",
    "artistic-1": "Artistic-1.0 Artistic-1.0-Perl", "artistic-2": "Artistic-2.0", "ofl-1.1": "OFL-1.0 OFL-1.1",
    "psf-2": "PSF-2.0 Python-2.0", "php-3": "PHP-3.0 PHP-3.01", "postgresql": "PostgreSQL", "ruby": "Ruby", "vim": "Vim",
    "ms-pl": "MS-PL", "ms-rl": "MS-RL", "odbl-1": "ODbL-1.0", "odc-by-1": "ODC-By-1.0", "pddl-1": "PDDL-1.0",
    "ogl-1": "OGL-UK-1.0", "ogl-2": "OGL-UK-2.0", "ogl-3": "OGL-UK-3.0", "cc0-1": "CC0-1.0",
    "cc-by": "CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc-by-nd": "CC-BY-ND-2.0 CC-BY-ND-3.0 CC-BY-ND-4.0", "cc-by-nc": "CC-BY-NC-2.0 CC-BY-NC-3.0 CC-BY-NC-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-2.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-2.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "openssl": "OpenSSL", "curl": "curl", "icu": "ICU", "ijg": "IJG", "ftl": "FTL", "w3c": "W3C", "upl-1": "UPL-1.0",
    "unicode": "Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016", "afl-3": "AFL-3.0", "osl-3": "OSL-3.0", "ecl-2": "ECL-2.0",
    "cecill-2.1": "CECILL-2.1", "cecill-b": "CECILL-B", "cecill-c": "CECILL-C", "mulanpsl-2": "MulanPSL-2.0",
    "sspl-1": "SSPL-1.0", "elastic-2": "Elastic-2.0", "blueoak-1": "BlueOak-1.0.0", "tcl": "TCL", "sleepycat": "Sleepycat",
}
# The first identifier, or a later one of an expression such as "MIT OR Apache-2.0".
SPDX_BEFORE = "(?<=spdx licen[cs]e identifier |spdx licen[cs]e identifier [a-z0-9 ]{1,80} (?:or|and) )"

# Names too short to stand for a license except after words such as "licensed under".
UNDER = "licensed under|licenced under|released under|distributed under|available under"
SHORT_NAMES = [
    ("mit", "mit(?: x11)?"), ("mit", "x11"), ("mit", "expat"), ("isc", "isc"), ("zlib", "zlib"), ("zlib", "zlib libpng"),
    ("bsd", "bsd"), ("bsd-2-clause", "bsd ?2"), ("bsd-3-clause", "bsd ?3"), ("bsd", "bsd style"), ("apache", "apache"), ("apache", "asl"),
    ("apache-2", "asl ?2(?: 0)?"), ("gpl", "(?:gnu )?gpl"), ("lgpl", "(?:gnu )?lgpl"), ("lgpl-2.1", "(?:gnu )?lgpl ?v?2 1"),
    ("agpl", "(?:gnu )?agpl"), ("gfdl", "(?:gnu )?(?:gfdl|fdl)"), ("mpl", "mpl"), ("mpl-1.1", "mpl ?v?1 1"), ("epl", "epl"),
    ("epl-1", "epl ?v?1(?: 0)?"), ("epl-2", "epl ?v?2(?: 0)?"), ("eupl", "eupl"), ("eupl-1.2", "eupl ?v?1 2"), ("cddl", "cddl"),
    ("cpl-1", "cpl"), ("bsl-1", "boost"), ("busl-1.1", "busl(?: 1 1)?"), ("artistic", "artistic"), ("ofl-1.1", "(?:sil )?ofl(?: 1 1)?"),
    ("psf-2", "psf"), ("php-3", "php"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("odbl-1", "odbl"), ("ogl", "ogl"),
    ("ogl-3", "ogl ?v?3(?: 0)?"), ("ncsa", "ncsa"), ("sspl-1", "sspl"), ("cc", "(?:a )?(?:cc|creative commons)"),
]

# (label, keyword, sentence) of the licenses' own texts.
SENTENCES = [
    ("mit", "permission is hereby granted free", "permission is hereby granted free of charge(?: to any person obtaining a copy(?: of this software)?)?"),
    ("mit", "permission notice shall", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("ncsa", "deal with the software", "to deal with the software without restriction"),
    ("bsl-1", "permission is hereby granted free", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "permission is hereby granted free", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "permission to use copy", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission to use copy", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms(?: with or without modification(?: are permitted)?)?"),
    ("bsd-2-clause", "views and conclusions contained", "the views and conclusions contained in the software and documentation are those of the authors"),
    ("bsd-3-clause", "contributors may be used", "names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2", "www apache org licenses", "www apache org licenses license 2 0"),
    ("apache-2", "no charge royalty free", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl-1", "published by the free software", "gnu general public license as published by the free software foundation(?: either)? version 1"),
    ("gpl-2", "published by the free software", "gnu general public license as published by the free software foundation(?: either)? version 2"),
    ("gpl-3", "published by the free software", "gnu general public license as published by the free software foundation(?: either)? version 3"),
    ("lgpl-2", "published by the free software", "gnu library general public license as published by the free software foundation(?: either)? version 2"),
    ("lgpl-2.1", "published by the free software", "gnu lesser general public license as published by the free software foundation(?: either)? version 2 1"),
    ("lgpl-3", "published by the free software", "gnu lesser general public license as published by the free software foundation(?: either)? version 3"),
    ("agpl-3", "published by the free software", "gnu affero general public license as published by the free software foundation(?: either)? version 3"),
    ("gpl-2", "contrast the gnu", "by contrast the gnu general public license is intended to guarantee your freedom"),
    ("gpl-3", "is a free copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "is a free copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", "version of the gnu lesser", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("mpl-2", "copy of the mpl", "if a copy of the mpl was not distributed with this file"),
    ("epl", "this eclipse public", "provided under the terms of this eclipse public license"),
    ("cpl-1", "this common public", "provided under the terms of this common public license"),
    ("cddl-1", "common development", "subject to the terms of the common development and distribution license"),
    ("eupl", "this european union", "this european union public licence the eupl applies to the work"),
    ("zlib", "origin of this software", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "do what the fuck", "do what the fuck you want to(?: public license)?"),
    ("beerware", "retain this notice you", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("json", "used for good not", "the software shall be used for good not evil"),
    ("artistic-1", "intent of this document", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", "license establishes the terms", "this license establishes the terms under which a given free software package may be copied"),
    ("psf-2", "psf hereby", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("openssl", "developed by the openssl", "this product includes software developed by the openssl project"),
    ("cc0-1", "affirmer hereby", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0-1", "work with this deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("odbl-1", "database contents", "any rights in individual contents of the database are licensed under the database contents license"),
    ("blessing", "author disclaims copyright", "the author disclaims copyright to this source code"),
    ("proprietary", "unauthorized copying", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "confidential and proprietary", "this software is the confidential and proprietary information of"),
]

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SEPARATORS = SEPARATOR + "+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[dict]:
    """All rules in order of priority; the base phrases come first.

    A keyword may be several, parted by ``|``, of which one must occur.
    """
    rules = [{"label": label, "keyword": phrase, "pattern": phrase, "sure": 1.0, "base": True}
             for phrase, label in BASE_PHRASES.items()]
    rules += [{"label": label, "keyword": keyword, "pattern": statement.format(f"(?:{name})"), "sure": sure, "base": False}
              for statement, sure in STATEMENTS for label, keyword, name in NAMES]
    identifiers = [(label, re.sub("[^a-z0-9]+", " ", name.lower())) for label, names in SPDX.items() for name in names.split()]
    other = [(label, "spdx lic", f"(?={name} ){SPDX_BEFORE}{name}") for label, name in identifiers]
    other += [(label, UNDER, f"(?:{UNDER}) (?:the )?(?:terms of )?(?:the )?{name}") for label, name in SHORT_NAMES]
    rules += [{"label": label, "keyword": keyword, "pattern": pattern, "sure": 1.0, "base": False}
              for label, keyword, pattern in [*other, *SENTENCES]]
    return [{"rule": i, **rule} for i, rule in enumerate(rules)]


def _any_start(keywords: set[str]) -> str:
    """A pattern for texts that start with one of ``keywords``, which tries each letter once."""
    if "" in keywords:
        return ""
    letters = sorted({k[0] for k in keywords})
    rest = [c.replace(" ", SEPARATORS) + _any_start({k[1:] for k in keywords if k[0] == c}) for c in letters]
    return rest[0] if len(rest) == 1 else f"(?:{'|'.join(rest)})"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(``doc_id``, n_words, n_base, first_word, last_word, base_labels, labels, score, detections).

    Words are runs of digits, letters and all characters beyond ASCII, with A-Z in lower
    case. ``n_base`` counts the places of base phrases; ``first_word`` and ``last_word`` are
    the words, from 0, at which the first and last start, null if there are none. Label
    columns are sorted and comma-joined. ``detections`` lists (first_word, n_words, label,
    sure) of every statement that was not suppressed; ``score`` is the surest, 0 without any.
    Null texts are empty; repeated rows each get the same result.
    """
    spark = docs.sparkSession
    rules = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(signature_rules())),
        "array<struct<rule int, label string, keyword string, pattern string, sure double, base boolean>>")))
    names = sorted({r["keyword"] for r in signature_rules()})
    keywords = F.array(*(F.lit(k) for k in names))
    # One pass over the text as it is sorts out nearly all documents before anything else is tried.
    any_keyword = f"(?i)(?:^|{SEPARATOR})(?:{_any_start({k for name in names for k in name.split('|')})})"
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SEPARATORS, " "))
    texts = docs.select(F.col(doc_id).alias("doc"), words.alias("words"))
    counted = texts.select("doc", F.xxhash64("words").alias("key"),
                           F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).cast("long").alias("n_words"))

    padded = F.concat(F.lit(" "), F.translate("words", UPPER, LOWER), F.lit(" "))
    hopeful = docs.where(F.rlike(F.col(text), F.lit(any_keyword))).select(F.col(doc_id).alias("doc"), words.alias("words"))
    # Repeated rows become one here, and the words are spelled out once for all rules.
    gated = hopeful.select("doc", F.xxhash64("words").alias("key"), padded.alias("words")).distinct()
    occurring = F.filter(keywords, lambda name: F.exists(
        F.split(name, "[|]"), lambda k: F.contains(F.col("words"), F.concat(F.lit(" "), k))))
    # A control character cannot occur in the words, so it can mark where a match starts and ends.
    marked = F.expr(r"split(regexp_replace(words, concat('(?<= )(?:', pattern, ')(?= )'), '\u0001$0\u0002'), '\u0001')")
    pieces = F.transform(marked, lambda p: F.struct(
        _spaces(p).alias("spaces"), (_spaces(F.substring_index(p, "\u0002", 1)) + 1).alias("length")))
    before = Window.partitionBy("doc", "key", "rule").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    places = (gated.select("doc", "key", "words", F.explode(occurring).alias("keyword"))
              .join(F.broadcast(rules), "keyword")
              .select("doc", "key", "rule", "label", "sure", "base", F.posexplode(pieces).alias("piece", "at"))
              .withColumn("first_word", F.sum("at.spaces").over(before) - 1).where("piece > 0")
              .withColumn("end_word", F.col("first_word") + F.col("at.length")))
    wider = (Window.partitionBy("doc", "key").orderBy("first_word", F.desc("end_word"), "rule")
             .rowsBetween(Window.unboundedPreceding, -1))
    kept = places.withColumn("stays", F.coalesce(F.max("end_word").over(wider) < F.col("end_word"), F.lit(True)))
    joined = lambda when: F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("label")))), ",")
    found = kept.groupBy("doc", "key").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first_word"))).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("base") | F.col("stays")).alias("labels"),
        F.max("sure").alias("score"),
        F.sort_array(F.collect_list(F.when(F.col("stays"), F.struct(
            "first_word", F.col("at.length").alias("n_words"), "label", "sure")))).alias("detections"))
    same = counted["doc"].eqNullSafe(found["doc"]) & (counted["key"] == found["key"])
    none = F.lit("")
    return counted.join(found, same, "left").select(
        counted["doc"].alias(doc_id), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"), "detections")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of every document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("detections")
