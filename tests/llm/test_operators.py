"""The corpus operators on small made-up rows: nulls, repeats, empty tables and clashing columns."""

import io
import time
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.llm import (attention_model, decontamination, language_model, line_dedup, main_text, mixing,
                           near_duplicates, quality_rules, secret_scan, sharding, web_archive)
from roomsense.llm.perfect_hash import PerfectHash

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
# Made-up documents; the credential is invented for the test.
DOCS = [
    (1, f"Intro words here {PASSAGE} and more", "en", "a", 1),
    (2, "a shared line of text\nown line of the second", "en", "a", 2),
    (3, "  A shared LINE of text \nsomething else entirely", "de", "b", 3),
    (4, 'é token = "abcdef0123456789abcdef" end', "de", None, 4),
    (5, None, None, None, None), (6, "", "en", "b", 6), (None, "text without an id", "en", "b", 7),
    (7, "same words in the same order", "en", "a", 8), (8, "same words in the same order", "en", "b", 9),
    (9, "twice the same row", "en", "b", 9), (9, "twice the same row", "en", "b", 9),
    (10, "x " * 30_000, "en", "a", 10),
]
SCHEMA = "doc_id long, text string, lang string, source string, shard long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE.upper()), (2, "Own line!"), (3, None), (4, "")],
                                 "item_id long, text string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_perfect_hash_numbers_its_keys():
    high, low = np.random.default_rng(1).integers(0, 2 ** 63, (2, 5000)).astype(np.uint64)
    table = PerfectHash.build(high, low)
    assert sorted(table.index(high, low)) == list(range(5000))


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(n):
    places = sharding.permuted(np.arange(n), n)
    assert sorted(places) == list(range(n))
    assert (sharding.permuted(places, n, inverse=True) == np.arange(n)).all()


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_documents(docs, 5).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == k) for k in range(5)]
    assert sum(map(len, sizes)) == len(DOCS) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert all(s == list(range(len(s))) for s in sizes)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    near = rng.integers(0, 2 ** 63, 40)
    values = {int(x) for x in near} | {int(x) ^ sum(1 << int(b) for b in rng.choice(63, k, False))
                                      for x in near for k in (1, 3, 4, 5)}
    found = near_duplicates.links(spark.createDataFrame([(v,) for v in values], "fp long")).distinct().collect()
    assert {frozenset(r) for r in found} == {frozenset((a, b)) for a in values for b in values
                                             if a != b and (a ^ b).bit_count() <= 4}


def test_the_search_for_links_sends_no_variants_through_the_driver(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(f"{tmp_path}/fingerprints")
    found = near_duplicates.links(spark.read.parquet(f"{tmp_path}/fingerprints"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_keep_one_row_of_a_group(docs):
    kept = near_duplicates.keep_one_per_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(9) == 1 and 7 in ids and 8 not in ids
    assert 5 in ids and 6 not in ids and None in ids  # null and empty texts are alike


def test_repeated_lines_stay_in_the_first_document(docs):
    rows = by_id(line_dedup.drop_repeated_lines(docs))
    assert rows[3].text == "something else entirely" and (rows[3].n_lines, rows[3].n_dropped) == (2, 1)
    assert rows[2].n_dropped == 0 and rows[8].text == "" and rows[9].n_dropped == 0 and rows[5].n_lines == 1


def test_archives_round_trip(spark):
    body = "<p>é</p>" * 50
    pages = spark.createDataFrame([(1, "http://a/\r\nx", body), (2, None, body), (3, "b", None), (4, "c", "")],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in web_archive.archived_pages(pages).collect()}
    assert rows[1].payload.decode() == body and rows[1].url == "http://a/\r\nx"
    assert (rows[2].record_type, rows[2].refers_to, rows[2].payload_bytes) == ("revisit", 1, len(body.encode()))
    assert rows[3].record_type == rows[4].record_type == "response"


def test_members_of_a_package_with_wide_fields_are_found():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z, z.open("a/b", "w", force_zip64=True) as f:
        f.write(b"stored bytes")
    start, length = web_archive.stored_members(out)["a/b"]
    assert out.getvalue()[start:start + length] == b"stored bytes"


def test_benchmark_windows_and_short_items(docs, benchmark):
    rows = by_id(decontamination.contaminated_documents(docs, benchmark))
    assert (rows[1].n_hit, rows[1].item_ids) == (12, ["1"]) and (rows[2].n_hit, rows[2].item_ids) == (2, ["2"])
    assert rows[5].n_words == 0 and rows[10].n_hit == 0 and None in rows


def test_quality_counts_and_verdicts(docs, spark):
    rows = by_id(quality_rules.judge_documents(docs, spark.createDataFrame([(1,)], "doc_id long")))
    assert rows[10].n_repeat_words == rows[10].n_words == 30_000 and rows[10].base_failed
    assert rows[5].n_words == 0 and not rows[5].kept and rows[2].n_dup_lines == 0


def test_quality_without_trusted_documents_is_left_to_the_base_rules(spark):
    # Made-up documents of different common words.
    text = lambda k: " ".join(f"w{(k * i) % 97}" for i in range(1, 90))
    docs = spark.createDataFrame([(k, text(k)) for k in range(1, 60)], "doc_id long, text string")
    for trusted in (docs.limit(0), docs.where("doc_id = 1")):
        assert all(r.kept for r in quality_rules.judge_documents(docs, trusted.select("doc_id")).collect())


def test_quality_sees_a_few_bad_words_and_the_order_of_words(spark):
    # Made-up documents: trusted ones, the same with 2 % of a word that they never hold, and shuffled ones.
    # Every document begins at another word, so none is a copy of a trusted one.
    words = [f"w{k}" for k in range(100)]
    bad, mixed = ["slur", *words[1:50], "slur", *words[51:]], words[::3] + words[1::3] + words[2::3]
    kinds = [words, words, bad, mixed]
    docs = spark.createDataFrame([(k, " ".join(kinds[k % 4][k // 4:] + kinds[k % 4][:k // 4])) for k in range(400)],
                                 "doc_id long, text string")
    rows = by_id(quality_rules.judge_documents(docs, docs.where("doc_id % 4 = 0").select("doc_id")))
    kept = [sum(rows[k].kept for k in range(kind, 400, 4)) for kind in range(4)]
    assert kept[0] >= 98 and kept[1] >= 98 and kept[2:] == [0, 0]


def test_quality_verdicts_do_not_depend_on_the_number_of_copies(spark):
    # Made-up documents over one vocabulary; those of one in ten hold many words that trusted ones never do.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{'odd' if k % 10 == 0 and at % 3 == 0 else 'w'}{w}" for at, w in enumerate(rng.integers(0, 60, 120)))
             for k in range(500)]
    shares = []
    for copies in (1, 12):
        docs = spark.createDataFrame([(k * 100 + c, text) for k, text in enumerate(texts) for c in range(copies)],
                                     "doc_id long, text string")
        trusted = docs.where("floor(doc_id / 100) % 10 in (1, 2, 3, 4)").select("doc_id")
        rows = quality_rules.judge_documents(docs, trusted).collect()
        for odd in (False, True):
            kept = [r.kept for r in rows if (r.doc_id // 100 % 10 == 0) == odd]
            shares.append(sum(kept) / len(kept))
    assert min(shares[::2]) > 0.95 and shares[1::2] == [0, 0]


def test_secret_spans_count_code_points(docs):
    rows = by_id(secret_scan.scan_secrets(docs, F.col("source"), F.col("source")))
    assert [(s.kind, s.start, s.end) for s in rows[4].spans] == [("assign", 2, 33), ("hex", 11, 33)]
    assert rows[5].spans == [] and rows[6].spans == []


def test_widely_copied_secrets_are_examples(spark):
    # Made-up strings in the form of credentials: one in 20 documents of one source, one copied to a second source.
    example, live = "Ab1" + "xY2-" * 6, "Cd3" + "zW4_" * 6
    docs = spark.createDataFrame([(k, f"see {example} here", "a") for k in range(20)]
                                 + [(20, f"my {live}", "a"), (21, f"my {live}", "b")],
                                 "doc_id long, text string, source string")
    rows = by_id(secret_scan.scan_secrets(docs, F.col("doc_id"), F.col("source")))
    assert [[(s.kind, s.live) for s in rows[k].spans] for k in (0, 20, 21)] == [
        [("opaque", False)], [("opaque", True)], [("opaque", True)]]


def test_raked_weights_match_targets(spark):
    cells = spark.createDataFrame([(a, b, "x", n) for a, b, n in (("s", "en", 90), ("s", "de", 10), ("t", "en", 50),
                                                                 ("t", "de", 70))],
                                  "source string, lang string, topic string, tokens long")
    even = lambda m, *v: spark.createDataFrame([(x, 0.5) for x in v], f"{m} string, target double")
    raked = mixing.rake(cells, {"source": even("source", "s", "t"), "lang": even("lang", "en", "de")})
    for m in ("source", "lang"):
        assert all(abs(r[1] - 0.5) < 2e-3 for r in raked.groupBy(m).agg(F.sum("weight")).collect())


def test_the_sample_has_the_target_shares(spark):
    # Made-up documents: 900 tokens of source s, 100 of t.
    docs = spark.createDataFrame([(k, "w " * 10, "en", "s" if k < 90 else "t") for k in range(100)],
                                 "doc_id long, text string, lang string, source string")
    even = spark.createDataFrame([("s", 0.5), ("t", 0.5)], "source string, target double")
    drawn = mixing.mix_documents(docs, targets={"source": even})
    tokens = dict(drawn.groupBy("source").agg(F.sum("n_tokens")).collect())
    assert abs(tokens["t"] / sum(tokens.values()) - 0.5) < 0.07 and abs(sum(tokens.values()) - 700) < 100
    # The same draw gives the documents themselves, repeats included.
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    assert ids(mixing.sample_documents(docs)) == ids(mixing.mix_documents(docs))


def test_main_text_of_a_page():
    page = """<body class="has-menu"><nav><a>Menu</a></nav><div class="ad">Buy</div><main><h1>T&amp;T</h1>
      <p>First <b>bold<br>text<p>Second &lt;b&gt;<script>x="</p>"</script></main><footer>F</footer>"""
    assert main_text.main_text(page) == "T&T\nFirst bold text\nSecond <b>" and main_text.main_text(None) == ""


def test_main_text_without_an_article_element():
    long = [f"Paragraph {k} " + "of running text that goes on for quite a while " * 3 for k in range(6)]
    lines = [" ".join(x.split()) for x in long]
    tags = [f"<p>{x}</p>" for x in long]
    menu = "<div><a href=x>Home</a> <a href=y>About</a></div>"
    items = [f"Item number {k} of a rather long list of things" for k in range(30)]
    page = f"<body>{menu}<div><h2>Title</h2>{''.join(tags[:3])}<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul></div>"
    assert main_text.main_text(page).split("\n") == ["Title", *lines[:3], *items]
    page = f"<body>{menu}<div>{''.join(tags[:4])}</div><div><h2>Part two</h2>{''.join(tags[4:])}<p>Short.</p></div>"
    assert main_text.main_text(page).split("\n") == [*lines[:4], "Part two", *lines[4:], "Short."]


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout has-sidebar"'])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_wrappers_of_the_main_text_are_not_left_out(wrapper, holder):
    page = (f"<body><nav><a>Menu</a></nav><{wrapper}><{holder}><p>First paragraph.</p><p>Second one.</p></{holder}>"
            f"<div class=sidebar>Other</div></{wrapper.split()[0]}><footer>F</footer>")
    assert main_text.main_text(page) == "First paragraph.\nSecond one."


def test_every_symbol_is_scored_once():
    rng = np.random.default_rng(3)
    weights, bigram = attention_model.initial(8), np.log(np.full((8, 8), 0.125, np.float32))
    texts = [np.append(rng.integers(0, 7, n), 7) for n in (0, 5, 31, 32, 100)]
    whole = attention_model.log_probabilities(weights, bigram, texts)
    assert len(whole) == sum(map(len, texts)) and (whole < 0).all()
    assert np.allclose(whole, np.concatenate([attention_model.log_probabilities(weights, bigram, [t])
                                              for t in texts]), atol=1e-5)


def test_a_symbol_is_chosen_on_two_short_levels():
    rng = np.random.default_rng(3)
    weights, bigram = attention_model.initial(500), np.log(rng.dirichlet(np.ones(500), 500)).astype(np.float32)
    slots, by_group, within = attention_model.two_levels(bigram)
    assert sorted(slots) == list(range(500)) and by_group.shape[1] + within.shape[1] <= 46
    x, y = rng.integers(0, 500, (2, 3, attention_model.WINDOW))
    whole = attention_model.outputs(weights, bigram, attention_model.attend(weights, x)[-1], x)
    assert np.allclose(np.exp(whole).sum(axis=1), 1, atol=1e-4)
    found = attention_model.next_log_probabilities(weights, (slots, by_group, within), x, y, np.ones(x.shape, bool))
    assert np.allclose(found, whole[np.arange(y.size), y.ravel()], atol=1e-4)


def test_scores_of_odd_documents(docs):
    rows = by_id(language_model.score_documents(docs, F.col("doc_id") != 3))
    assert len(rows) == 11 and rows[5].n_tokens == 1 and all(r.score < 0 and r.base_score < 0 for r in rows.values())


def test_empty_tables(spark, docs, benchmark):
    none, ids = docs.limit(0), docs.select("doc_id").limit(0)
    assert near_duplicates.keep_one_per_group(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert decontamination.contaminated_documents(none, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(DOCS)
    assert quality_rules.judge_documents(none, ids).count() == 0
    assert secret_scan.scan_secrets(none, F.col("source"), F.col("source")).count() == 0
    assert mixing.sample_documents(none).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.archived_pages(pages).count() == 0 and main_text.extract_main_text(pages).count() == 0


def test_frequent_words_are_cut_off_between_counts(spark):
    counts = spark.createDataFrame([(w, n) for w, n in zip("abcdef", (9, 7, 7, 5, 5, 1))], "word string, n long")
    found = [sorted(r.word for r in language_model.frequent_counts(counts, most).collect()) for most in (0, 2, 3, 4, 6)]
    assert ["".join(f) for f in found] == ["", "a", "abc", "abc", "abcdef"]


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    n = 12
    weights = {k: w.astype(float) for k, w in attention_model.initial(n).items()}
    bigram = np.log(rng.dirichlet(np.ones(n), n))
    x, y = rng.integers(0, n, (2, 4, attention_model.WINDOW))

    def loss():
        logits = attention_model.outputs(weights, bigram, attention_model.attend(weights, x)[-1], x)
        return (np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(y.size), y.ravel()]).mean()

    for name, gradient in attention_model.gradients(weights, bigram, x, y).items():
        for _ in range(5):
            at = tuple(rng.integers(0, size) for size in weights[name].shape)
            before = weights[name][at]
            sides = []
            for step in (1e-5, -1e-5):
                weights[name][at] = before + step
                sides.append(loss())
            weights[name][at] = before
            assert abs((sides[0] - sides[1]) / 2e-5 - gradient[at]) < 1e-5, name


@pytest.mark.parametrize("page", ["<div>a word " * 100_000, "<p>" + "<span>word " * 100_000, "<header>x " * 50_000,
                                  "<div>x " * 50_000 + "</p>" * 50_000])
def test_deeply_nested_pages_take_linear_time(page):
    begin = time.process_time()
    main_text.main_text(page)
    assert time.process_time() - begin < 20  # minutes, if every element looked at all around it
