"""The corpus operators on small made-up rows: nulls, empty and repeated texts, and results checked by plain Python."""

import itertools
import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillstack.llm import compression, exact_dedup, language, licenses, mixing, near_dedup, neighbours, packing, passages, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows():
    """Invented words; copies, near copies, a shared passage, nulls and a repeated row."""
    chance = random.Random(1)
    words = ["".join(chance.choices("abcdefgh", k=4)) for _ in range(400)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    passage, base = text(30), chance.choices(words, k=200)
    texts = [text(chance.randrange(1, 150)) for _ in range(30)]
    texts += [f"{text(20)} {passage} {text(20)}" for _ in range(5)]
    for k in range(8):
        near = list(base)
        near[20 * k] = "edited"
        texts.append(" ".join(near))
    texts += [" ".join(base).upper(), " ".join(base), "", None, " \n ", "one two", "ONE two", "ü" * 5000 + " end"]
    rows = [(k, t, "en", ("a", "b", None)[k % 3], 0) for k, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_near_duplicates_match_brute_force(docs, empty):
    def shingles(text):
        words = words_of((text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in made_up_rows() if r[0] is not None}
    group = {k: k for k in sets}
    for _ in range(5):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("segments_per_task", [30_000, 3])
def test_passages_match_brute_force(docs, empty, segments_per_task, monkeypatch):
    monkeypatch.setattr(passages.repeated_windows, "__defaults__", (20, segments_per_task))
    seen, want = set(), {}
    for key, text in sorted({r[0]: r[1] for r in made_up_rows() if r[0] is not None}.items()):
        words, drop = words_of(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            drop |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[key] = (len(words), len(drop), b" ".join(w for k, w in enumerate(words) if k not in drop).decode())
    found = passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found if r.doc_id is not None} == want
    assert len(found) == docs.count() and passages.without_repeats(empty).count() == 0


def test_exact_duplicates_keep_the_largest_id_once(docs, empty):
    rows = made_up_rows()
    found = exact_dedup.deduplicate(exact_dedup.with_digest(docs)).collect()
    assert len(found) == len(rows)
    normal = lambda t: (t or "").encode().lower()
    for r in found:
        same = [x[0] for x in rows if normal(x[1]) == normal(r.text)]
        assert r.group_size == len(same) and r.keep_id == max((k for k in same if k is not None), default=None)
    kept = [normal(r.text) for r in found if r.kept]
    assert sorted(kept) == sorted({normal(x[1]) for x in rows})
    assert exact_dedup.deduplicate(exact_dedup.with_digest(empty)).count() == 0


def test_an_index_of_earlier_texts_drops_only_what_it_holds(docs):
    digests = exact_dedup.with_digest(docs)
    earlier = digests.filter("doc_id < 10").groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    left = exact_dedup.new_texts(digests, exact_dedup.build_index(earlier, 4), 4)
    known = {r.digest for r in earlier.collect()}
    assert left.count() == len([r for r in digests.collect() if r.digest not in known])


def test_perfect_hash_fills_every_slot():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    levels, bits = exact_dedup.build_hash(keys)
    assert sorted(exact_dedup.slots(keys, levels, bits)) == list(range(5000))


def test_budget_is_met_exactly_and_reruns_agree(docs, empty):
    lengths, counts = np.array([3, 5, 11, 400]), np.array([4, 3, 10, 5])
    for budget in (0, 14, 40, 411, 2000):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert taken @ lengths == budget and (taken <= counts).all()
    first, again = (sorted(map(tuple, mixing.mix(docs).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == docs.count() and all(r[4] <= 3 * r[1] for r in first)
    assert mixing.mix(empty).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, 64).collect()
    for key, text in [(r[0], r[1]) for r in made_up_rows() if r[0] not in (None, 3)]:
        joined = b"".join(r.ids for r in sorted((r for r in pieces if r.doc_id == key), key=lambda r: r.piece))
        assert np.frombuffer(joined, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    placed = sorted((r.sequence_id, r.offset, r.length) for r in packing.pack(packing.token_pieces(docs, path, 64).drop("ids"), 64).collect())
    assert len(placed) == len(pieces)
    for _, rows in itertools.groupby(placed, key=lambda r: r[0]):
        end = 0
        for _, offset, length in rows:
            assert offset == end
            end += length
        assert end <= 64
    assert packing.packed_documents(empty, path).count() == 0


@pytest.mark.parametrize("text", ["İstanbul ǅ straße", "it's <|endoftext|> a_b 12", "x y J̌", "漢字 and ½ ²", "Σίσυφος ΟΔΟΣ"])
def test_tokens_equal_the_tokenizer_on_odd_signs(text):
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert np.frombuffer(tokenizer.encode([text.encode()])[0], "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_toxic_sentences_are_found_in_unseen_documents(spark):
    chance = random.Random(2)  # made-up sentences; "vile" stands for an offending word
    sentence = lambda bad: " ".join([*(chance.choice("abcdefghij") * 5 for _ in range(6)), *(["vile"] if bad else [])])
    rows = [(k, ". ".join(sentence(k % 4 == 0 and j == 2) for j in range(5)), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.filter("doc_id < 300"))
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all(found[k].predicted == y for k, _, y in rows if k >= 300) and found[900].score == found[901].score == 0
    assert all("vile" in s for k in range(300, 400, 4) for s in found[k].offending)


def test_languages_are_told_apart(spark, empty):
    rows = [(k, " ".join(random.Random(k).choices(("the and of with", "der und die nicht")[k % 2].split(), k=9)), ("en", "de")[k % 2]) for k in range(60)]
    table = spark.createDataFrame([*rows, (70, None, "en"), (71, "12 !", "de"), (72, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict(table, language.learn(table.filter("doc_id < 40"))).collect()}
    assert all(found[k] == lang for k, _, lang in rows) and {found[70], found[71], found[72]} == {"und"}
    assert language.predict(empty, language.learn(empty)).count() == 0


def test_neighbours_are_found_and_odd_vectors_left_out(spark):
    points = np.random.default_rng(3).standard_normal((1500, 16))
    points[100:400] = points[0]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, per_list=100, rows_per_task=120).orderBy("query_id", "rank").toPandas()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        mine = found[found.query_id == query]
        hits += len(set(mine.vec_id) & set(np.lexsort((np.arange(1500), distance))[:10]))
        assert len(mine) == 10 and np.allclose(mine.score, distance[mine.vec_id])
    assert hits >= 135 and set(found.query_id) == set(range(0, 1500, 100))
    assert neighbours.nearest(table.filter("vec_id >= 2000 AND vec_id < 2400"), F.lit(True)).count() == 0


def test_neighbours_are_found_among_evenly_spread_vectors_and_copies(spark):
    vectors = np.random.default_rng(5).standard_normal((6000, 48))
    vectors[100:160] = vectors[100]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, per_list=100).orderBy("query_id", "rank").toPandas().groupby("query_id")["vec_id"].apply(list)
    hits = 0
    for query, near in found.items():
        distance = ((vectors - vectors[query]) ** 2).sum(1)
        distance[query] = np.inf
        hits += len(set(near) & set(np.argsort(distance, kind="stable")[:10]))
    assert len(found) == 120 and hits >= 0.95 * 1200
    assert found[100] == list(range(101, 111))


def test_licence_lines_are_found(spark, empty):
    table = spark.createDataFrame([(1, "Some text.\nreleased under THE mit license\nMore."), (2, "All rights reserved."), (3, None), (4, "rights of all reserved seats")], "doc_id long, text string")
    assert sorted((r.doc_id, r.line, r.license) for r in licenses.license_notices(table).collect()) == [(1, 1, "MIT"), (2, 0, "All rights reserved")]
    assert licenses.license_notices(empty).count() == 0


def test_every_distinct_text_is_indexed(docs, monkeypatch):
    indexed, build = [], exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda groups, buckets: indexed.append(groups) or build(groups, buckets))
    digests = exact_dedup.with_digest(docs)
    assert exact_dedup.deduplicate(digests).filter("group_size IS NULL").count() == 0
    assert indexed[0].count() == digests.select("digest").distinct().count()


def test_wrapped_and_embedded_licence_notices_are_found(spark):
    wrapped = {name: textwrap.fill(licenses.NOTICES[name], 40) for name in ("MIT permission", "BSD", "Apache-2.0 header")}
    # made up for the test
    texts = [
        f"MIT License\n\nCopyright (c) 2020 Some Body\n\n{wrapped['MIT permission']}\n\nThe above notice shall be kept.",
        "/*\r\n * " + wrapped["BSD"].replace("\n", "\r\n * ") + "\r\n */",
        "A small tool. Released under the MIT License. See LICENSE for details.",
        f"One file. All rights reserved. All rights reserved. Then\n{wrapped['Apache-2.0 header']} and more.",
        "the software " * 300 + licenses.NOTICES["GPL-3.0"],
        "Redistribution of the software and use of source code are not what this text permits.",
    ]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (0, 4, "MIT permission"), (1, 1, "BSD"), (2, 0, "MIT"), (3, 0, "All rights reserved"), (3, 0, "All rights reserved"), (3, 1, "Apache-2.0 header"), (4, 0, "GPL-3.0")]
    assert {r.matched for r in found if r.doc_id in (0, 2)} == {wrapped["MIT permission"], "Released under the MIT License."}


def test_repeated_word_pairs_count_once_on_both_sides(spark):
    found = licenses.license_notices(spark.createDataFrame([(1, licenses.NOTICES["MIT permission"])], "doc_id long, text string")).collect()
    assert [(r.license, r.similarity) for r in found] == [("MIT permission", 1.0)]


def test_context_trees_compress_and_sum_to_one(docs):
    found = compression.score_texts(docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)))).collect()
    assert len(found) == docs.count() and all(r.score < 0 for r in found)
    runs, _ = compression.byte_runs([b"abracadabra" * 5])
    runs, counts = np.unique(runs, return_counts=True)
    keys, bits = compression.decisions(runs)
    found = compression.levels(keys, np.repeat(counts, 8) * (1 - bits), np.repeat(counts, 8) * bits, compression.DEPTH, 0)
    nexts = (runs[5] >> 8 << 8) | np.arange(256)
    assert np.isclose((10 ** compression.log_probabilities(nexts, found, [])).sum(), 1)


def test_the_pipeline_keeps_columns_and_handles_odd_rows(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, scratch_dir)
        assert table.columns == docs.columns
    assert corpus_pipeline.run(spark, scratch_dir).count() > 20


def test_pipeline_stages_keep_columns_with_clashing_names(docs, spark, scratch_dir):
    names = ["score", "predicted", "offending", "digest", "bucket", "split", "keep_id", "group_size", "kept", "first", "size", "taken", "_times", "_copy", "node"]
    table = docs.select("*", *(F.concat_ws(":", F.lit(n), "doc_id").alias(n) for n in names))
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 40, 3)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, table, scratch_dir)
        assert found.columns == table.columns
        for r in found.collect():
            assert all(r[n] == f"{n}:{r.doc_id}" for n in names if r.doc_id is not None)


def test_toxicity_sample_is_bounded_by_text_size(docs, spark):
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    assert not toxicity.learn(docs, labels, size=10).weights.any()


def test_toxicity_is_fitted_outside_the_driver(docs, spark, monkeypatch):
    here, fit = os.getpid(), toxicity.fit

    def elsewhere(*args):
        assert os.getpid() != here
        return fit(*args)

    monkeypatch.setattr(toxicity, "fit", elsewhere)
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    assert len(toxicity.learn(docs, labels).weights)


def test_runs_that_come_again_are_added_up_on_the_way():
    tally, found = compression.Tally(), np.arange(-300_000, 300_000)
    for weight in (1, 0, 1, 1, 1, 1, 0, 1):
        tally.add(found, weight)
        assert sum(len(keys) for keys, _ in tally.waiting) <= 1 << 20
    keys, n = tally.total()
    assert (keys == found).all() and (n == 6).all()
