"""Near duplicates against comparing all pairs."""

import random
import re

from pyspark.sql import functions as F

from hushwire.llm import near_dup
from hushwire.llm.storage import stored


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if 0 < len(found) < size:
        return {tuple(found)}
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def brute_force(docs, size, percent):
    sets = [(i, shingles(t, size)) for i, t in docs]
    least = {i: i for i, _ in sets}
    changed = True
    links = [
        (a, b)
        for k, (a, x) in enumerate(sets)
        for b, y in sets[:k]
        if x and y and (a == b or 100 * len(x & y) >= percent * len(x | y))
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return sorted((i, len(s), least[i], i == least[i]) for i, s in sets)


def made_up_docs():
    pick = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "x#", "the"]
    notice = pick.choices(vocabulary, k=25)  # a passage that many texts share
    texts = [None, "", " \n", "one", "One", "one two", "one  two\n", "two one"]
    for _ in range(12):
        body = pick.choices(vocabulary, k=pick.randint(5, 150)) + notice * pick.randint(0, 1)
        for _ in range(pick.randint(1, 12)):
            copy = list(body)
            for _ in range(pick.randint(0, 1 + len(copy) // 60)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(pick.choice([" ", "\n"]).join(copy))
    # A chain: each text is near the next one, but not near those further on.
    chain = pick.choices(vocabulary, k=100)
    for k in range(8):
        texts.append(" ".join([f"new{i}" for i in range(3 * k)] + chain[3 * k :]))
    ids = list(range(10, 10 + len(texts)))
    pick.shuffle(ids)
    return list(zip(ids, texts))


def rows(frame):
    return sorted(tuple(r) for r in frame.select("doc_id", "n_shingles", "component_id", "kept").collect())


def test_components_equal_brute_force(make_docs):
    docs = made_up_docs()
    assert rows(near_dup.near_duplicates(make_docs(docs), 3, 85)) == brute_force(docs, 3, 85)


def test_default_shingles_equal_brute_force(make_docs):
    docs = made_up_docs()
    assert rows(near_dup.near_duplicates(make_docs(docs))) == brute_force(docs, 5, 80)


def test_repeated_ids_and_empty_table(make_docs):
    docs = [(7, "a b c d e f"), (3, "a b c d e f"), (7, "x y z u v w"), (9, "x y z u v w"), (9, None)]
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(make_docs(docs)).collect()}
    assert got == {3: 3, 7: 3, 9: 3}
    assert near_dup.near_duplicates(make_docs([])).count() == 0


def test_large_group_with_members_just_under_the_threshold(make_docs):
    pick = random.Random(5)
    body = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(150):  # edited copies, some of them sharing their edits
        copy, shared_edits = list(body), pick.choice([0, 0, 4, 7])
        for k in range(shared_edits):
            copy[11 * k + 3] = f"edit{shared_edits}"
        for _ in range(pick.randint(0, 5)):
            copy[pick.randrange(120)] = f"own{pick.randrange(1000)}"
        del copy[: pick.choice([0, 0, 6])]
        docs.append((i, " ".join(copy)))
    expected = brute_force(docs, 3, 85)
    assert len({r[2] for r in expected}) > 1
    assert rows(near_dup.near_duplicates(make_docs(docs), 3, 85)) == expected


def test_full_sets_are_not_sent_to_python(spark, make_docs):
    docs = make_docs([(1, "a b c d"), (2, "a b c d e"), (3, "a b c x y z")]).withColumnRenamed("doc_id", "class_id")
    sketches = docs.select("class_id", near_dup.sketch_text(F.col("text"), 3)["registers"].alias("registers"))
    sets = stored(docs.select("class_id", near_dup.set_column(F.col("text"), 3).alias("full")), "sets")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "u long, v long")
    links = near_dup.Comparison(sketches, sets, 50).links(pairs)
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    assert "EvalPython" not in links._jdf.queryExecution().executedPlan().toString()


def test_connected_leaders_share_one_set_of_differences(spark, make_docs):
    docs = make_docs([(1, "a b c d e f g"), (2, "a b c d e f h"), (3, "a b c x y z"), (4, "a b c x y w")])
    sets = docs.select(F.col("doc_id").alias("class_id"), near_dup.set_column(F.col("text"), 3).alias("full"))
    # Two bands with leaders 1 and 2, which are linked; 3 and 4 are left out of both.
    named = spark.createDataFrame(
        [(band, i, max(1, i - 1), 60, band, 1) for band in (1, 2) for i in (1, 2, 3, 4)],
        "band long, class_id long, label long, n long, leader long, led long",
    )
    links, bands = near_dup._shared_differences(named, near_dup.Comparison(None, sets, 60))
    assert [tuple(r) for r in links.collect()] == []
    # 3 and 4 share "b c x" and "c x y", and lack the same shingles of the leader; one leader gives each band once.
    met = bands.groupBy("class_id").count().collect()
    assert {r["class_id"] for r in met} >= {3, 4}
    assert bands.select("near").distinct().count() == 1
    assert bands.count() == bands.select("class_id", "place").distinct().count()


def test_texts_that_stay_are_not_shuffled(make_docs):
    kept = near_dup.keep_one_of_each(make_docs([(1, "a b c d e f"), (2, "a b c d e f"), (3, "x y z")]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    plan = kept._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().head().toString()
