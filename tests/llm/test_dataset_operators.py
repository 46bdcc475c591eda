"""Exact copies, manifests and source audits against brute force, odd rows included."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricemart.llm import exact_dedup, manifest, source_divergence

# Columns beyond the usual ones, with names that results and steps in between also use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, path string, slot string, keep_id string"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up documents: NULLs, empty and long texts, repeated rows and ids, a text that most rows share."""
    texts = [None, "", " \n ", "One  two\tthree", "One two three", "é" * 3000, "word " * 20_000, "Straße 42 straße", *["the same text"] * 30]
    rows = [(i if i != 3 else None, t, ("en", "de", None)[i % 3], ("a", "b", None, "c")[i % 4], None if i % 5 else i, "x", "y", "z", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[7], (7, "another text", "en", "a", 1, "x", "y", "z", "k"), (None, "the same text", "fr", "a", 1, "x", "y", "z", "k")], SCHEMA)


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("frequent", [0.001, 0.2])
def test_copies_equal_brute_force(odd_rows, frequent):
    groups = defaultdict(list)
    for r in odd_rows.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")].append(r["doc_id"])
    want = sorted((str(i), str(smallest(ids)), len(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    rows = exact_dedup.find_copies(odd_rows, frequent).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in rows) == want
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    left = exact_dedup.remove_copies(odd_rows, frequent)
    assert left.columns == odd_rows.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(str(smallest(ids)) for ids in groups.values())


def tree(nodes):
    """Root of a list of digests, and the siblings of each on its way up."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def check_manifest(docs):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha256("".join(encode(r[c]) for c in columns).encode()).hexdigest()
    by_lang = defaultdict(list)
    for r in docs.collect():
        by_lang[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    langs = sorted(by_lang, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([n for *_, n in sorted(by_lang[name])]) for name in langs]
    root, onward = tree([subroot for subroot, _ in trees])
    want = sorted(
        (node, subroot, root, sha256("".join(path + over).encode()).hexdigest()) for name, (subroot, paths), over in zip(langs, trees, onward) for (*_, node), path in zip(sorted(by_lang[name]), paths)
    )
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*columns))
    proven = manifest.prove(leaves)
    assert proven.columns == [*docs.columns, "leaf", "subroot", "root", "siblings"]
    # Every other row was changed since.
    now = F.when(F.col("n_chars") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    rows = manifest.verify(proven.withColumn("leaf_now", now)).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in rows) == want
    assert all(r["verified"] == (r["folded_root"] == root) == (r["leaf"] == r["leaf_now"]) for r in rows)


def test_manifest_equals_a_plain_tree(odd_rows):
    check_manifest(odd_rows)


def test_manifest_of_partitions_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    n = F.col("id")
    docs = spark.range(150).select((n * 7 % 151).alias("doc_id"), F.concat(F.lit("text "), n).alias("text"), F.when(n < 101, "en").when(n < 118, "de").when(n < 119, "fr").otherwise("es").alias("lang"), F.lit("s").alias("source"), n.alias("n_chars"))
    check_manifest(docs)


def test_source_audit_equals_brute_force(odd_rows, spark):
    # Made-up texts with words of different frequency by source; a third of the rows lie in one source.
    more = spark.range(90).selectExpr(
        "id + 100 AS doc_id", "concat('Common wörd ', repeat(concat('w', id % 7, ' '), int(id % 5)), 'END-end') AS text", "if(id % 10 = 0, 'de', 'en') AS lang", "if(id % 3 = 0, 'hot', concat('s', id % 4)) AS source",
        "0L AS n_chars", "'' AS row", "'' AS path", "'' AS slot", "'' AS keep_id",
    )
    docs, least, top = odd_rows.union(more), 4, 3
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[r["lang"] or "", r["source"] or ""].update(words)
        held[r["lang"] or ""].update(set(words))
    want = []
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= least]
        shares = lambda c: {t: 1 + 1_000_000_000 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        own, whole = shares(counts[lang, source]), shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        pairs = [(sum(abs(own[t] - p) for t, p in shares(c).items()), item) for (other, item), c in counts.items() if other == lang and item != source]
        terms = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
            want += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    assert sorted(map(tuple, source_divergence.audit_sources(docs, least, top).collect())) == sorted(want)


def test_no_rows_give_no_rows(odd_rows):
    none = odd_rows.limit(0)
    assert exact_dedup.find_copies(none).count() == exact_dedup.remove_copies(none).count() == manifest.manifest(none).count() == source_divergence.audit_sources(none).count() == 0
