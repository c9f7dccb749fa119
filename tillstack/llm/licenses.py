"""Find licence notices in documents by comparing normalised text with templates.

Text and templates are lower-cased and reduced to words; their likeness is the Dice coefficient of
their word bigrams: twice the number of common ones over the number of both, each distinct one counted
once. Runs of words anywhere in a text are compared, so a notice may be wrapped over lines or stand
within other prose. A coefficient of at least t needs a share of t / (2 - t) of the template's bigrams,
so a text holds both words of one of a few; a search for those leaves out most documents first.
Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by licence, as their publishers word them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "MIT": "Released under the MIT License.",
    "MIT permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}


def tokens(text: Column) -> Column:
    """Runs of letters and digits, each with the other characters up to the next."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))


def bigrams(found: Column) -> Column:
    """Pairs of neighbouring words of `found` tokens, in lower case."""
    words = F.transform(found, lambda token: F.lower(F.regexp_extract(token, r"^[\p{L}\p{N}]+", 0)))
    return named(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(wanted: list[str], least: float) -> set[str]:
    """Bigrams of which a text at least `least` alike must hold one: one more than it can lack, of the longest."""
    lacking = int(len(wanted) * (1 - least / (2 - least)) + 1e-9)
    return set(sorted(wanted, key=lambda pair: (-len(pair), pair))[: lacking + 1])


def runs(own: Column, wanted: Column, least: float) -> Column:
    """For each place where a run like `wanted` can begin, the end that makes it most alike.

    Both ends of the best run are bigrams of the template that occur nowhere else in it: without any
    other end it is as alike or more. So a run ends before its first bigram comes again, and a
    position of the text lies in no more runs than the template has bigrams.
    """
    most = F.floor(F.size(wanted) * (2 - least) / least + 1e-9).cast("int")

    def ends(first: Column, run: Column) -> Column:
        return named(F.slice(F.array_distinct(run), 1, most), lambda seen: F.array_max(F.transform(F.array_intersect(seen, wanted), lambda pair, k: F.struct(
            (F.lit(2.0) * (k + 1) / (F.array_position(seen, pair) + F.size(wanted))).alias("similarity"),
            (k + 1).alias("common"), first.alias("first"), (first + F.array_position(run, pair).cast("int") - 1).alias("last"),
        ))))

    def from_first(first: Column) -> Column:
        again = F.array_position(F.slice(own, first + 1, F.size(own)), F.get(own, first - 1)).cast("int")
        return named(F.slice(own, first, F.when(again > 0, again).otherwise(F.size(own))), lambda run: ends(first, run))

    firsts = F.filter(F.sequence(F.lit(1), F.size(own)), lambda k: F.array_contains(wanted, F.get(own, k - 1)))
    return F.filter(F.transform(firsts, from_first), lambda run: run["similarity"] >= least)


def license_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """Every run of words that is at least `least` like one of `notices`, wherever it stands in a text.

    Returns doc_id, line (where the run begins, from 0), license, similarity and matched (the run as
    written). Of runs that share words, the one with the most bigrams of its notice stays, then the most
    alike, then the first notice in code-point order. A notice needs two words or more. Null and empty
    texts give no row; repeated rows give their own.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(sorted(notices.items()), "license string, notice string").select("license", F.array_distinct(bigrams(tokens(F.col("notice")))).alias("wanted")).filter(F.size("wanted") > 0)
    known = sorted(tuple(pair.split(" ")) for pair in set().union(*(anchors(row["wanted"], least) for row in templates.collect())))

    def may_match(text: Column) -> Column:  # the lower-case text is made once
        return named(F.lower(text), lambda low: reduce(or_, (low.contains(a) & low.contains(b) for a, b in known), F.lit(False)))

    # one row holds all templates, whose number is a parameter
    all_templates = F.broadcast(templates.agg(F.collect_list(F.struct("license", "wanted")).alias("templates")))
    texts = docs.filter(may_match(F.col("text"))).select("doc_id", "text", tokens(F.col("text")).alias("tokens"))
    texts = texts.withColumn("own", bigrams(F.col("tokens"))).filter(F.size("own") > 0).crossJoin(all_templates)

    fitting = F.filter("templates", lambda t: F.size(F.array_intersect("own", t["wanted"])) >= F.size(t["wanted"]) * least / (2 - least) - 1e-9)
    found = F.flatten(F.transform(fitting, lambda t: F.transform(runs(F.col("own"), t["wanted"], least), lambda run: F.struct(
        (-run["common"]).alias("rank"), (-run["similarity"]).alias("unlike"), t["license"].alias("license"), run["first"].alias("first"), run["last"].alias("last")))))
    # a run of bigrams covers one word more
    apart = lambda kept, run: F.forall(kept, lambda k: (k["last"] + 1 < run["first"]) | (run["last"] + 1 < k["first"]))
    none = F.array().cast("array<struct<rank:int,unlike:double,license:string,first:int,last:int>>")
    kept = F.reduce(F.array_sort(found), none, lambda kept, run: F.when(apart(kept, run), F.array_append(kept, run)).otherwise(kept))

    before = F.concat(F.regexp_extract("text", r"^[^\p{L}\p{N}]*", 0), F.array_join(F.slice("tokens", 1, F.col("run.first") - 1), ""))
    matched = F.concat(F.array_join(F.slice("tokens", F.col("run.first"), F.col("run.last") - F.col("run.first") + 1), ""), F.regexp_extract(F.get("tokens", F.col("run.last")), r"^\S+", 0))
    return texts.select("doc_id", "text", "tokens", F.explode(kept).alias("run")).select(
        "doc_id", (F.size(F.split(before, r"\r\n|\n|\r")) - 1).alias("line"), "run.license", (-F.col("run.unlike")).alias("similarity"), matched.alias("matched"))
