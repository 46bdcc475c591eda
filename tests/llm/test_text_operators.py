"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import os
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pricemart.llm import bpe, components, decontamination, html_extraction, jobs, language_id, quality_rules, sharding, simhash, substring_dedup, toxicity
from pricemart.llm.quality_classifier import score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept string"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up documents: NULLs, empty and very long texts, repeated rows and ids, columns that clash with results."""
    texts = [None, "", " \n ", "one", "One  two\tthree", "é" * 5000, "word " * 30_000, "a b c d\n\na b c d", "a b c d\n\na b c d", "<|endoftext|> x"]
    rows = [(i if i != 3 else None, t, None if i % 3 else "en", "s", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (7, "another text", "en", "s", 1, "x", "y")], SCHEMA)


def test_fingerprints_and_groups_equal_brute_force(spark, odd_rows, tiny):
    docs = odd_rows.select("doc_id", "text").union(spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").where("doc_id > 99"))
    rows = docs.collect()

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [plain(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min((r["doc_id"] for r, o in zip(rows, group) if o == g and r["doc_id"] is not None), default=None) for g in group}
    want = sorted((str(r["doc_id"]), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, group))
    assert sorted((str(a), b, str(c)) for a, b, c in simhash.near_duplicates(docs).collect()) == want


def test_one_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (2, c), (2, c), (None, c), (None, "alone"), (None, "alone")], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, a), (2, b), (2, c), (None, "alone")}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components.components(links.union(spark.createDataFrame([(900, 901), (5, 5), (None, 1)], "a long, b long")))
    assert {r["root"] for r in found.where("node < 300").collect()} == {0} and found.count() == 300


def test_tokens_equal_the_tokenizer_and_decode(spark, odd_rows):
    from tokenizers import Tokenizer

    vocabulary = jobs.word_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    rows = bpe.decode(bpe.encode(odd_rows, vocabulary), vocabulary).collect()
    want = [(r["doc_id"], tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in odd_rows.collect()]
    assert sorted((str(r["doc_id"]), r["ids"]) for r in rows) == sorted((str(i), ids) for i, ids in want)
    assert all(r["decoded"] == tokenizer.decode(r["ids"], skip_special_tokens=False) for r in rows)


def test_rule_counts_equal_plain_ones(odd_rows):
    for row in quality_rules.apply_rules(odd_rows).join(odd_rows.select("doc_id", "text").distinct(), "doc_id").where("doc_id != 7").collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = {w: windows.count(w) for w in set(windows)}
        repeats = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeats))
        assert not row["kept"] or not row["base_failed"]


def test_shards_hold_every_row_once(odd_rows):
    rows = sharding.assign_shards(odd_rows, 8).collect()
    assert sorted(r["text_crc32"] for r in rows) == sorted(zlib.crc32((r["text"] or "").encode()) for r in odd_rows.collect())
    for shard in {r["shard"] for r in rows}:
        own = [r["slot"] for r in rows if r["shard"] == shard]
        assert sorted(own) == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)


def test_shard_order_depends_on_rows_and_seed_alone(spark, tiny, tmp_path):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    slots = []
    try:
        for k, (partitions, seed) in enumerate([(3, 0), (11, 0), (3, 1)]):
            spark.conf.set(setting, partitions)
            written = sharding.write_shards(docs.repartition(partitions), str(tmp_path / str(k)), 4, seed, bucket_bytes=20_000)
            assert written.select("shard", "bucket").distinct().count() > 8
            # A task writes one bucket.
            assert written.groupBy(F.input_file_name()).agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0
            rows = sharding.with_slots(written.select("row.doc_id", "shard", "bucket", "place")).collect()
            slots.append({r["doc_id"]: (r["shard"], r["slot"]) for r in rows})
    finally:
        spark.conf.set(setting, before)
    assert slots[0] == slots[1] != slots[2]


def test_repeated_passage_goes_and_its_first_copy_stays(spark, odd_rows):
    rng = np.random.default_rng(1)
    word = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))
    passage = f"Begin {word(30)}. Then {word(25)}."
    docs = [(1, f"{word(9)}. {passage} {word(9)}"), (2, f"{word(12)} {passage}\n{word(20)}"), (3, f"{word(60)}")]
    df = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    (found,) = substring_dedup.repeated(df).collect()
    assert (found["doc_id"], found["first_doc_id"]) == (2, 1) and docs[1][1][found["start"] : found["end"]] == passage
    left = {r["doc_id"]: r for r in substring_dedup.remove_repeated(df).collect()}
    assert left[1]["text"] == docs[0][1] and left[3]["text"] == docs[2][1]
    assert passage not in left[2]["text"] and left[2]["n_chars"] == len(left[2]["text"])
    assert substring_dedup.remove_repeated(odd_rows).count() == odd_rows.count()


def test_passages_without_sentence_ends_or_blanks_are_found(spark):
    rng = np.random.default_rng(2)
    word = lambda n, letters="abcdefgh": " ".join("".join(rng.choice(list(letters), 6)) for _ in range(n))
    chinese = lambda n: "".join(map(chr, rng.integers(0x4E00, 0x9FFF, n)))
    rows = []
    for i in range(0, 40, 2):
        text, gap = (word, " ") if i % 4 else (chinese, "")
        shared = text(50)
        rows += [(i + k, gap.join([text(int(rng.integers(5, 60))), shared, text(int(rng.integers(5, 60)))])) for k in (0, 1)]
    found = substring_dedup.repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(1, 40, 2)) and all(r["first_doc_id"] == r["doc_id"] - 1 for r in found)


def test_latent_space_comes_from_all_documents(spark):
    # Made-up texts, each in very many documents.
    names = [f"t{i}" for i in range(10)]
    texts = [" ".join(names[(i * k + k) % 10] for k in range(1, 4 + i % 5)) for i in range(12)]
    docs = spark.range(60_000).select(F.element_at(F.array(*[F.lit(t) for t in texts]), (F.col("id") % 12 + 1).cast("int")).alias("text"))
    got = decontamination.latent_space(docs, pa.array(names, pa.large_string()), decontamination.Limits(rank=3))
    counts = np.array([[t.split().count(n) for n in names] for t in texts], float)
    idf = np.log1p((1 + 60_000) / (1 + 5_000 * (counts > 0).sum(axis=0)))
    want = np.linalg.eigh((counts * idf).T @ (counts * idf))[1][:, -3:]
    basis = got / idf[:, None]
    assert np.abs(basis @ basis.T - want @ want.T).max() < 1e-3


def test_leaks_are_the_documents_that_hold_an_item(spark, tiny):
    docs, items = (spark.read.parquet(os.path.join(tiny, f"{name}.parquet")) for name in ("documents", "benchmark"))
    plain = lambda text: b" %s " % b" ".join(decontamination.words(text))
    want = {(d["doc_id"], i["item_id"]) for d in docs.collect() for i in items.collect() if plain(i["text"]) in plain(d["text"])}
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()}
    assert want and len(want & got) >= 0.9 * len(want) and len(got - want) <= 1


def test_an_item_in_many_documents_is_still_found(spark, tiny):
    docs, items = (spark.read.parquet(os.path.join(tiny, f"{name}.parquet")) for name in ("documents", "benchmark"))
    first = items.orderBy("item_id").first()
    third = F.col("doc_id") % 3 == 0
    copied = docs.select("doc_id", F.when(third, F.concat_ws(" ", "text", F.lit(first["text"]), "text")).otherwise(F.col("text")).alias("text"))
    few = spark.createDataFrame([(0, f"Some words before. {first['text']} And after."), (1, "nothing of the kind"), (2, None)], "doc_id long, text string")
    for table in (copied, few):
        got = {r["doc_id"] for r in decontamination.leaks(table, items).where(F.col("item_id") == first["item_id"]).collect()}
        assert got >= {r["doc_id"] for r in table.where(third & F.col("text").isNotNull()).collect()} and 1 not in got


def test_short_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "水的沸点是多少")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "They asked: who wrote it, and when"), (2, "who then wrote it"), (3, "问题：水的沸点是多少？一百度"), (4, "it who wrote"), (5, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()} == {(1, 1), (3, 2)}


def test_article_text_without_its_surroundings(spark):
    # Made-up page with the parts that surround an article.
    html = "<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<div class='comments'>nice</div></article><footer>end</footer><script>var x='</p>'</script>"
    pages = spark.createDataFrame([(1, "https://a.example/x", html), (2, None, None), (3, "bad", ""), (4, "https://a.example/y", "<p>free text")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_extraction.extract(pages).collect()} == {1: "A & B one two three", 2: "", 3: "", 4: "free text"}


def test_open_tags_and_comments_in_articles():
    # Made-up pages: tags that HTML allows to stay open, stray end tags, comments under different names.
    text = lambda html: html_extraction.main_text(html_extraction.read(html), None)
    assert text("<article><p class='ad'>Buy<p>Real text</article>") == "Real text"
    assert text("<article><ul><li class='ad'>Buy<li>One<ul><li>Two</ul></ul>Three</article>") == "One Two Three"
    assert text("<article><table><tr><td class=ad>Buy<td>One<tr><td>Two</table>Three</article><p>End") == "One Two Three"
    assert text("<div><article>One</div><p>Two</article>Three") == "One Two"
    assert text("<div><nav>Menu</div><p>Free") == "Free"
    for name in ("post-comments", "user-comments", "reader-comments", "comments", "comment-list"):
        assert text(f"<article>One<div class='{name}'>nice <p>read</div>Two</article>") == "One Two"
    assert text("<div class='no-comments'>Free</div>") == "Free"


def test_long_pages_align_fast_and_wrappers_stay_small():
    rng = np.random.default_rng(4)
    blocks = ["<p>a{}</p>", "<h2>b{}</h2>", "<ul><li>c{}</ul>", "<div>d{}</div>"]
    page = lambda n: html_extraction.Wrapper.of(html_extraction.read("<main>" + "".join(blocks[k].format(i) for i, k in enumerate(rng.integers(0, 4, n))) + "</main>"))
    start = time.monotonic()
    page(20_000).merge(page(20_000))
    assert time.monotonic() - start < 30
    pages = [page(100) for _ in range(50)]
    wrapper = pages[0]
    for other in pages[1:]:
        wrapper = wrapper.merge(other)
    assert len(wrapper.items) < 400 and sum(map(len, wrapper.groups)) < 2000
    # Written out with one letter for each kind of item, the wrapper matches every page.
    letters = {item: chr(0x4E00 + k) for k, item in enumerate(sorted({item for own in pages for item in own.items}))}
    some = [f"[{''.join(letters[item] for item in group)}]*" if group else "" for group in wrapper.groups]
    expression = re.compile("".join(group + letters[item] for group, item in zip(some, wrapper.items)) + some[-1])
    assert all(expression.fullmatch("".join(letters[item] for item in own.items)) for own in pages)


def test_text_of_pages_by_their_host(spark):
    # Made-up pages: classes that only tell of a sidebar, a subheading in every article, equal openings, copies of one page.
    opening = "The same long introduction opens every text of this site. " * 3
    html = {f"https://class.example/{name}": f"<div class='{name}'><article>Text</article></div>" for name in ("layout has-sidebar", "no-comments", "sidebar")}
    html |= {f"https://fixed.example/{i}": f"<article><h4>Ingredients</h4><p>Text {i}</p></article>" for i in range(4)}
    html |= {f"https://free.example/{i}": f"<div>Imprint</div><h1>Title {i}</h1><h4>Ingredients</h4><p>Text {i}</p><div>End</div>" for i in range(4)}
    html |= {f"https://opening.example/{i}": f"<div>Imprint</div><p>{opening}Text {i}</p>" for i in range(4)}
    html |= {f"https://copies.example/{i}": "<div>Head</div><p>Text</p>" for i in range(4)}
    pages = spark.createDataFrame([(i, *page) for i, page in enumerate(html.items())], "page_id long, url string, html string").repartition(3)
    want = {"class": "Text", "fixed": "Ingredients Text {}", "free": "Title {0} Ingredients Text {0}", "opening": opening + "Text {}", "copies": "Head Text"}
    for row in html_extraction.extract(pages).collect():
        site, _, name = row["url"].removeprefix("https://").partition(".example/")
        assert row["text"] == want[site].format(name)


def test_learned_scores_hold_on_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    languages = language_id.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in languages]) > 0.98
    for scored, label in ((score_quality(docs, labels), "quality"), (toxicity.score_toxicity(docs, labels), "toxic")):
        rows = scored.join(labels, "doc_id").where("held_out").collect()
        assert np.mean([r[label] == r["predicted"] for r in rows]) > 0.9


def test_every_operator_takes_odd_and_no_rows(spark, odd_rows):
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (2, "too short")], "item_id long, text string")
    for docs in (odd_rows, odd_rows.limit(0)):
        n = docs.count()
        for result in (score_quality(docs, labels), toxicity.score_toxicity(docs, labels), language_id.identify(docs), quality_rules.apply_rules(docs), sharding.assign_shards(docs), simhash.near_duplicates(docs)):
            assert result.count() == n
        assert simhash.keep_one(docs).columns == quality_rules.keep_good(docs).columns == docs.columns
        assert decontamination.leaks(docs, items).count() == 0
        assert simhash.keep_one(docs).count() <= n and substring_dedup.remove_repeated(docs).count() == n
