"""Licence notices and licence texts inside texts, found by their word bigrams.

Letters are lower-cased and everything but letters separates words, so versions, years,
comment marks and line breaks do not matter.  The Dice coefficient of two bigram sets is
twice their overlap over the sum of their sizes.  A passage may begin and end at any word
of the text.  Extending it by a bigram of the wording never lowers its coefficient, so the
best passages begin where a run of such bigrams begins, and only those are compared.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import bound_to, ready

LEAST_DICE = 0.8
LONG_WORDING = 400  # bigrams

# Wordings of licence notices: (licence, text).
NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
               "except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache", 'Unless required by applicable law or agreed to in writing, software distributed under the '
               'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
               "either express or implied. See the License for the specific language governing permissions "
               "and limitations under the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                 "License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                 "License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
            "License, or (at your option) any later version."),
    ("mit", "Released under the MIT License."),
    ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
            'associated documentation files (the "Software"), to deal in the Software without restriction, '
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
            "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
# Whole licences: (licence, file in licence_texts).
FULL_TEXTS = (
    ("apache", "apache-2.0.txt"), ("artistic", "artistic-1.0.txt"), ("bsd", "bsd-3-clause.txt"),
    ("cc0", "cc0-1.0.txt"), ("gfdl", "gfdl-1.2.txt"), ("gfdl", "gfdl-1.3.txt"), ("gpl", "gpl-1.0.txt"),
    ("gpl", "gpl-2.0.txt"), ("gpl", "gpl-3.0.txt"), ("lgpl", "lgpl-2.0.txt"), ("lgpl", "lgpl-2.1.txt"),
    ("lgpl", "lgpl-3.0.txt"), ("mit", "mit.txt"), ("mpl", "mpl-1.1.txt"), ("mpl", "mpl-2.0.txt"),
)
TEMPLATES = NOTICES + tuple(
    (licence, files("barwise.llm").joinpath("licence_texts", name).read_text("utf-8"))
    for licence, name in FULL_TEXTS)


def bigrams(text: Column) -> Column:
    """The pairs of neighbouring words of a text in order, lower-case and of letters only."""
    normal = F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}]+", " ")))
    return bound_to(F.split(normal, " "), lambda w: F.transform(
        F.slice(w, 2, F.size(w)), lambda word, i: F.concat_ws(" ", F.get(w, i), word)))


def known_wordings(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> list[tuple]:
    """(order, licence, bigrams) of the templates, a fixed small list."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                                 "place int, licence string, wording string")
    found = rows.select("place", "licence", bigrams(F.col("wording"))).collect()
    return sorted((place, licence, list(pairs)) for place, licence, pairs in found)


def listed(values: list[str]) -> Column:
    """A constant array of strings without line breaks."""
    return F.split(F.lit("\n".join(values)), "\n")


def licence_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     templates: tuple[tuple[str, str], ...] = TEMPLATES,
                     least: float = LEAST_DICE) -> DataFrame:
    """(id, licence, dice, passage): each passage whose Dice coefficient with the wording of a
    licence is at least ``least``.

    Wordings have two words or more.  A passage has at most as many bigrams as a wording
    of that coefficient can have.  Of passages that overlap, the one that shares most bigrams with its
    wording is reported, so a whole licence comes before the notices in it; ties go to the
    higher coefficient, then to the template listed first.  Null and empty texts have no
    passages; repeated rows are reported each time.
    """
    ready(docs.sparkSession)
    nearest = least / (2 - least)  # of the smaller size over the larger one
    wordings, signs = [], {False: set(), True: set()}
    for place, licence, pairs in known_wordings(docs.sparkSession, templates):
        distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
        needed = math.ceil(len(distinct) * nearest - 1e-9)
        # A match lacks so few bigrams that it has one of these; long ones are rare in other texts.
        signs[len(distinct) >= LONG_WORDING].update(distinct[:len(distinct) - needed + 1])
        wordings.append(F.struct(
            F.lit(place).alias("place"), F.lit(licence).alias("licence"), listed(distinct).alias("pairs"),
            F.lit(len(distinct)).alias("size"), F.lit(needed).alias("needed"),
            F.lit(math.ceil(len(pairs) / nearest)).alias("longest")))

    def may_match(pairs: Column) -> Column:
        short, long = (F.arrays_overlap(pairs, listed(sorted(signs[size]))) if signs[size] else F.lit(False)
                       for size in (False, True))
        return short | ((F.size(pairs) >= math.ceil(LONG_WORDING * nearest)) & long)

    def with_earlier(pairs: Column) -> Column:
        """(at, pair, before): every bigram with the place where it last occurred, or -1."""
        in_order = F.array_sort(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))))
        return bound_to(in_order, lambda o: F.array_sort(F.transform(o, lambda p, i: F.struct(
            p["at"].alias("at"), p["pair"].alias("pair"),
            F.when(F.get(o, i - 1)["pair"] == p["pair"], F.get(o, i - 1)["at"]).otherwise(-1).alias("before")))))

    def best_from(first: Column, marked: Column, wording: Column) -> Column:
        """The passage from a bigram on that matches a wording best."""
        def step(state: Column, pair: Column) -> Column:
            new = (pair["before"] < first).cast("int")
            size, shared = state["size"] + new, state["shared"] + F.when(pair["known"], new).otherwise(0)
            dice = 2 * shared / (size + wording["size"])
            best = F.when(pair["known"] & (dice > state["best"]["dice"]), F.struct(
                shared.alias("shared"), dice.alias("dice"), pair["at"].alias("last"))).otherwise(state["best"])
            return F.struct(size.alias("size"), shared.alias("shared"), best.alias("best"))

        nothing = F.struct(F.lit(0).alias("shared"), F.lit(0.0).alias("dice"), F.lit(0).alias("last"))
        best = F.aggregate(F.slice(marked, first + 1, wording["longest"]), F.struct(
            F.lit(0).alias("size"), F.lit(0).alias("shared"), nothing.alias("best")), step, lambda s: s["best"])
        return bound_to(best, lambda b: F.struct(
            (-b["shared"]).alias("order"), (-b["dice"]).alias("lower"), wording["place"].alias("place"),
            first.alias("first"), b["last"].alias("last"), wording["licence"].alias("licence")))

    def matches(pairs: Column, wording: Column) -> Column:
        marked = F.transform(pairs, lambda p: F.struct(
            p["at"].alias("at"), p["before"].alias("before"),
            F.array_contains(wording["pairs"], p["pair"]).alias("known")))
        return bound_to(marked, lambda m: F.filter(F.transform(
            F.filter(m, lambda p, i: p["known"] & ~F.coalesce(F.get(m, i - 1)["known"], F.lit(False))),
            lambda p: best_from(p["at"], m, wording)), lambda found: -found["lower"] >= least))

    def apart(found: Column) -> Column:
        """Those that overlap none before them; a passage ends one word after its last bigram begins."""
        return F.aggregate(found, F.slice(found, 1, 0), lambda kept, f: F.when(
            F.exists(kept, lambda k: (k["first"] <= f["last"] + 1) & (f["first"] <= k["last"] + 1)), kept)
            .otherwise(F.concat(kept, F.array(f))))

    text = F.regexp_replace(F.col(text_col), r"\r\n?", "\n")

    def passages(pairs: Column) -> Column:
        fitting = F.filter(F.array(*wordings), lambda w: F.size(F.array_intersect(pairs, w["pairs"])) >= w["needed"])
        found = bound_to(with_earlier(pairs), lambda p: F.flatten(F.transform(fitting, lambda w: matches(p, w))))
        spelled = F.regexp_extract_all(text, F.lit(r"\p{L}+[^\p{L}]*"), F.lit(0))
        return bound_to(spelled, lambda words: F.transform(
            bound_to(F.array_sort(found), apart), lambda f: F.struct(
                f["licence"].alias("licence"), (-f["lower"]).alias("dice"),
                # Without what follows the last word on other lines.
                F.regexp_replace(F.array_join(F.slice(words, f["first"] + 1, f["last"] - f["first"] + 2), ""),
                                 r"\s*(\n[^\p{L}]*)?\z", "").alias("passage"))))

    found = bound_to(bigrams(text), lambda pairs: F.when(may_match(pairs), passages(pairs)))
    return docs.select(F.col(id_col).alias("id"), F.explode(found).alias("found")).select(
        "id", "found.licence", "found.dice", "found.passage")
