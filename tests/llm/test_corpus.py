"""Source mixing, page text, toxicity, likelihoods, nearest vectors and the pipeline."""

import math
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comptoir.llm import bpe, html_text, jobs, katz, mixing, nearest, toxicity
from comptoir.sources.storage import materialize
from comptoir.sources.tables import table_path


def test_exponent_meets_its_limit():
    tokens = [1000, 100, 10]
    exponent = mixing.find_exponent(tokens, max_repeats=3.0)
    assert max(mixing.repeats(tokens, mixing.weights_at(tokens, exponent))) == pytest.approx(3.0)
    exponent = mixing.find_exponent(tokens, target_entropy=0.8)
    assert mixing.entropy(mixing.weights_at(tokens, exponent)) == pytest.approx(0.8)
    assert mixing.find_exponent([], 2.0) == mixing.find_exponent([5, 5], 2.0) == 0.0


def test_mix_keeps_all_and_repeats_small_sources(spark):
    rows = [(i, "a b c d", "large" if i % 10 else None, 1) for i in range(4000)] + [(1, "a b c d", "large", 1)] * 2 + [(-1, None, "tiny", 1), (-2, "", "tiny", 1)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string, mix int")
    found = mixing.mix(frame, max_repeats=2.5).collect()
    count = Counter(r["source"] for r in found)
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}
    tokens = [3602 * 4, 400 * 4, 2]
    wanted = mixing.repeats(tokens, mixing.weights_at(tokens, mixing.find_exponent(tokens, 2.5)))
    assert count["large"] == 3602 and count[None] == pytest.approx(wanted[1] * 400, rel=0.02) and 4 <= count["tiny"] <= 6
    assert sum(r["doc_id"] == 1 for r in found) == 3
    assert all(0 <= r["mix"]["position"] < 1 for r in found)
    early = Counter(r["source"] for r in found if r["mix"]["position"] < 0.25)
    assert early[None] / early.total() == pytest.approx(count[None] / len(found), abs=0.05)
    assert mixing.mix(frame.limit(0)).collect() == []


def test_passes_equal_their_closed_form(spark):
    """A source of t tokens is read (largest / t) ** (1 - exponent) times, so the limit on
    repeats, met by the smallest source, gives the exponent."""
    sizes = {"a": 6000, "b": 1500, "c": 300}
    rows = [(i, source, "w x y z") for source, n in sizes.items() for i in range(n)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id int, source string, text string"), max_repeats=4.0).select("source", "doc_id", "mix.*").collect()
    power = math.log(4) / math.log(6000 / 300)
    passes = {s: (6000 / n) ** power for s, n in sizes.items()}
    budget = sum(passes[s] * n for s, n in sizes.items())
    read = Counter((r["source"], r["doc_id"]) for r in found)
    for s, n in sizes.items():
        times = [read[s, i] for i in range(n)]
        assert sum(times) == pytest.approx(passes[s] * n, rel=0.02)
        assert set(times) <= {math.floor(passes[s] + 1e-6), math.ceil(passes[s] - 1e-6)}
        assert {round(r["weight"], 6) for r in found if r["source"] == s} == {round(passes[s] * n / budget, 6)}


def test_sources_without_spaces_weigh_by_their_tokens(spark, tmp_path):
    """Both sources have as many tokens, so neither is repeated."""
    pq.write_table(pa.table({"doc_id": range(400), "source": ["ja", "en"] * 200, "text": ["語彙と文法を学ぶ" * 20, "語彙と文法を学ぶ " * 20] * 200}), tmp_path / "documents.parquet")
    weights = {r["source"]: r["weight"] for r in jobs.mixed_sources(spark, str(tmp_path)).collect()}
    assert weights["ja"] == pytest.approx(0.5, abs=0.05)
    assert jobs.mixed_sources(spark, str(tmp_path)).count() < 500


def texts(html):
    """Lines that markup vouches for, without marks, and the others."""
    own, loose = html_text.lines_of(html)
    return own and [line for line, _ in own], loose


def test_markup_tells_the_main_text():
    page = """<html><head><title>t</title></head><body><nav>menu</nav><div class="cookie-notice">ok?</div><article><header><h1>A &amp; B</h1></header>
    <p>one <b>two</b>three<br>four</p><aside>ad</aside><p>last<script>x</script></p><section class="comments"><p>first!</p></section></article><footer>f</footer>"""
    assert texts(page)[0] == ["A & B", "one twothree four", "last"]
    assert texts(None) == texts("") == (None, [])


def test_names_of_the_layout_hide_no_article():
    assert texts('<div class="container right-sidebar"><p>before</p><article><p>text</p></article></div>')[0] == ["text"]
    assert texts('<article class="post comments-open"><p>text</p><div id="comments"><article>first!</article></div></article>')[0] == ["text"]
    assert texts('<div class="nav-left"><main><p>text</p></main></div><div class="sidebar">links</div>') == (["text"], [])


def test_end_tags_may_be_left_out():
    assert texts('<article><p class="comment">Note<p>real text<p>more</article>')[0] == ["real text", "more"]
    assert texts('<article><ul><li class="ad">Buy<li>one<ul><li>deep</ul><li>two</ul><p>end</article>')[0] == ["one", "deep", "two", "end"]
    assert texts("<article><table><tr><td class=ad>x<td>a<tr><td>b<p>c</table>d</article>")[0] == ["a", "b", "c", "d"]
    assert texts("<article><span><div>one</span> two</div>three</article>after")[0] == ["one two", "three"]


def test_the_longer_of_article_and_main_counts():
    assert texts("<article>Teaser</article><main><p>The text itself</p></main>")[0] == ["The text itself"]
    assert texts("<main><p>Short</p><article>The text itself</article></main>")[0] == ["The text itself"]


def test_unclosed_tags_take_time_by_their_number():
    for tag in ("<p>", "<b>", "<li>x", "<div>", "<p><b>"):
        start = time.process_time()
        html_text.lines_of("<article>" + tag * 40_000 + "text")
        assert time.process_time() - start < 5


def test_hints_count_where_the_neighbour_agrees(spark):
    """Titles and prices stay; the same notice on every page goes, by comparison alone."""
    page = lambda i: (f'<article><div class="entry-header"><h1>Title {i}</h1></div><p class="notice">We use cookies<p>Text {i}'
                      f'<p class="share-price">{i} euros</p><p class="share">Tell your friends</p></article>')
    rows = [(i, f"http://h.example.org/a/{i}", page(i)) for i in range(20)] + [(90, "http://alone.example.org/", page(90)), (91, None, page(91))]
    found = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {i: found[i] for i in range(20)} == {i: f"Title {i}\nText {i}\n{i} euros" for i in range(20)}
    assert found[90] == "Title 90\nWe use cookies\nText 90\n90 euros\nTell your friends" and found[91].startswith("Title 91\nWe use")
    assert html_text.extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in "xy")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_pages_without_an_article_lose_what_their_neighbour_has(spark):
    page = lambda text: f"<div>Top line</div><div>{text}</div><div>Imprint</div>"
    rows = [(i, f"http://h.example.org/a/{i}?x", page(f"text {i}")) for i in range(30)]
    rows += [(100, "http://alone.example.org/", page("alone")), (101, None, page("no address")), (102, "http://h.example.org/b", None),
             (103, "http://h.example.org/c", "<article>sure</article>")]
    found = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {i: found[i] for i in range(30)} == {i: f"text {i}" for i in range(30)}
    assert found[100] == "Top line\nalone\nImprint" and found[101] == "Top line\nno address\nImprint" and found[102] == "" and found[103] == "sure"


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda text: f"<div>Top line</div><div>{text}</div><div>Imprint</div>"
    rows = [(1, "http://h.example.org/a", page("one")), (2, "http://h.example.org/a?again", page("one")), (3, "http://h.example.org/b", page("two")),
            (4, "http://h.example.org/b", page("two")), (5, "http://twins.example.org/a", page("one")), (6, "http://twins.example.org/a?print=1", page("one")),
            (7, "http://print.example.org/a", page("one")), (8, "http://print.example.org/a?print=1", page("one") + "<div>Printed</div>")]
    found = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    whole = "Top line\none\nImprint"
    assert found == {1: "one", 2: "one", 3: "two", 4: "two", 5: whole, 6: whole, 7: whole, 8: f"{whole}\nPrinted"}


def test_toxicity_knows_misspellings(spark):
    """Words that stand for insults here are made up."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    text = lambda bad: " ".join(rng.choices(plain, k=60) + ["zorkblat", "quixmump"] * bad)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:800]] + [(5000, 1), (3, None)], "doc_id int, toxic int")
    model = toxicity.learn(documents, labels)
    score = lambda texts: [r[0] for r in spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1).select(toxicity.score(documents, model)).collect()]
    held = score([t for _, t, _ in rows[800:]])
    assert sum((s > 0.5) == (x == 1) for s, (_, _, x) in zip(held, rows[800:])) >= 90
    clean, misspelt, empty, none = score([" ".join(plain[:60]), " ".join(plain[:60]) + " zorkblatt quixxmump zorkbllat", "", None])
    assert misspelt > clean and empty == none < 0.5
    assert score([]) == []


def test_katz_learns_all_pairs_and_probabilities_sum_to_one(spark):
    """Against the model written out with dictionaries. There are more words than any
    short list of frequent ones holds, and most pairs are of rare words."""
    rng = random.Random(1)
    phrases = [[f"w{rng.randrange(6000)}" for _ in range(5)] for _ in range(2500)]
    texts = [[w for _ in range(12) for w in phrases[min(int(rng.paretovariate(0.6)), 2499) if rng.random() < 0.5 else rng.randrange(2500)]] for _ in range(900)]
    texts[7] = ["never", "seen", *texts[8][::-1]]
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id int, text string").repartition(5)
    found = {r["doc_id"]: r["score"] for r in katz.score(frame, F.col("doc_id") % 10 != 7).collect()}

    streams = [["", *x, ""] for x in texts]
    training = [x for i, x in enumerate(streams) if i % 10 != 7]
    words, pairs = Counter(w for x in training for w in x[1:]), Counter(p for x in training for p in zip(x, x[1:]))
    assert len(words) > 4000
    factors = lambda counts: katz.discounts(np.bincount(np.minimum(list(counts.values()), 7), minlength=8))
    shrunk = lambda c, factor: c * factor[c - 1] if c <= 5 else c
    of_word, of_pair, total = factors(words), factors(pairs), words.total() + katz.SPARE
    single = {w: shrunk(c, of_word) / total for w, c in words.items()}
    never = 1 - sum(single.values())
    after = {}
    for (first, second), c in pairs.items():
        after.setdefault(first, {})[second] = shrunk(c, of_pair) / (words[first] + katz.SPARE)
    weight = {w: (1 - sum(x.values())) / (1 - sum(single[v] for v in x)) for w, x in after.items()}
    likely = lambda first, second: after.get(first, {}).get(second) or weight.get(first, 1) * single.get(second, never)
    for first in ["", "never", *texts[0][:20]]:
        assert sum(likely(first, w) for w in words) + likely(first, "never") == pytest.approx(1)
    for i, x in enumerate(streams):
        assert found[i] == pytest.approx(sum(math.log10(likely(*p)) for p in zip(x, x[1:])))


def test_likelihoods(spark):
    rng = random.Random(2)
    texts = ["the cat sat on the mat"] * 40 + [" ".join(rng.choices(["the", "cat", "A", "b", f"rare{i}"], k=8)) for i in range(80)] + [None, "", "unseen words only"]
    rows = [(i, x) for i, x in enumerate(texts)] + [(0, texts[0]), (None, "no key")]
    found = katz.score(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") < 100).collect()
    assert len(found) == len(rows)
    tokens = {i: [*(x or "").lower().split(), ""] for i, x in rows}
    counts = Counter(w for i, x in rows if i is not None and i < 100 for w in tokens[i])
    total, distinct = counts.total(), len(counts)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert r["score"] < 0
    scores = {r["doc_id"]: r for r in found}
    assert scores[0]["score"] > scores[0]["base_score"]
    assert katz.score(spark.createDataFrame(rows, "doc_id int, text string").limit(0), F.lit(True)).collect() == []


def test_nearest_vectors_find_most_true_ones(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    made[500:520] = made[0]
    rows = [(i, x.tolist()) for i, x in enumerate(made)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0] * 3), (5200, [None] + [1.0] * 15), (0, made[0].tolist()), (None, made[1].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest.search(frame, F.col("vec_id") % 50 == 0).collect()
    units = made / np.linalg.norm(made, axis=1, keepdims=True)
    exact = {}
    for q in range(0, 3000, 50):
        scores = (units * units[q]).sum(1)
        scores[q] = -9
        exact[q] = np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()
    own = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in exact}
    assert {r["query_id"] for r in found} == set(exact)
    assert own[0] == [500, 501, 502, 503, 504]
    assert sum(len(set(own[q]) & set(exact[q])) for q in exact) >= 0.9 * 5 * len(exact)
    few = nearest.search(frame.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert nearest.search(frame.limit(0), F.lit(True)).collect() == []


def test_pipeline_keeps_columns_order_and_clean_documents(spark, odd_dir):
    documents = spark.read.parquet(table_path(odd_dir, "documents"))
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == documents.columns, name
        before, docs = docs, materialize(after, spark, name)
        assert docs.count() > 0
    tokens = corpus_pipeline.encode(spark, docs, odd_dir)
    assert tokens.count() == docs.count()
    mixed = mixing.mix(before, tokens=bpe.count(F.col("text"), jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    wanted = [r[0] for r in mixed.orderBy("mix.position").select("doc_id").collect()]
    shuffled = materialize(tokens.select("doc_id", "position").repartition(3), spark, "shuffled")
    assert [r[0] for r in shuffled.orderBy("position").collect()] == wanted
    toxic = spark.read.parquet(table_path(odd_dir, "labels")).where("toxic = 0").select("doc_id").distinct()
    kept = corpus_pipeline.drop_toxic(spark, documents, odd_dir)
    assert kept.join(toxic, "doc_id", "left_semi").count() >= 0.95 * documents.join(toxic, "doc_id", "left_semi").count()


def test_pipeline_without_documents_or_labels(spark, odd_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(table_path(odd_dir, name)).limit(0).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_kind_of_label_speaks_for_all(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id int, text string")
    for labels, kept in (([], 20), ([(i, 1) for i in range(9)], 0), ([(i, 0) for i in range(9)], 20)):
        model = toxicity.learn(documents, spark.createDataFrame(labels, "doc_id int, toxic int"))
        assert documents.where(toxicity.score(documents, model) < jobs.TOXIC_FROM).count() == kept


def test_jobs_return_a_row_for_each_input_row(spark, odd_dir):
    count = spark.read.parquet(table_path(odd_dir, "documents")).count()
    for job in (jobs.encoded_documents, jobs.toxicity_scores, jobs.document_token_counts, jobs.text_likelihoods, jobs.near_duplicates, jobs.repeated_passages):
        assert job(spark, odd_dir).count() == count
    assert jobs.page_texts(spark, odd_dir).count() == spark.read.parquet(table_path(odd_dir, "pages")).count()
    assert jobs.mixed_sources(spark, odd_dir).select("doc_id").distinct().count() == count
