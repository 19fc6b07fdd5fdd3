import random
import re

from fianchetto.llm.graph import components
from fianchetto.llm.near_duplicates import near_duplicates

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, size, percent):
    """Compares all pairs of sets and merges what is similar."""
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def result(spark, rows, size, percent):
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int").repartition(4)
    return {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(frame, size, percent).collect()}


def test_same_as_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for base in range(30):
        words = rng.choices(vocabulary, k=rng.randrange(20, 200))
        for copy in range(rng.choice([1, 2, 5, 12])):  # each copy drifts further from the first
            for _ in range(copy % 4):
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
            rows.append((len(rows), " ".join(words)))
    rng.shuffle(rows)
    rows += [(900, None), (901, ""), (902, "\n \t"), (903, "One two"), (904, "one TWO"), (905, "É one"), (906, "é one"),
             (907, "long " * 50000), (908, rows[0][1]), (909, "two one")]
    assert result(spark, rows, 3, 85) == brute_force(rows, 3, 85)


def test_texts_just_below_and_at_the_threshold(spark):
    """Many texts that share most of their words; only some are similar."""
    common = [f"c{k}" for k in range(160)]
    rows = [(i, " ".join(common + [f"own{i}x{k}" for k in range(10 + i % 9)])) for i in range(60)]
    expected = brute_force(rows, 3, 85)
    assert 1 < sum(kept for _, _, kept in expected.values()) < 60
    assert result(spark, rows, 3, 85) == expected


def test_groups_without_one_centre(spark):
    """Neighbours in a chain of texts are similar, its ends are not."""
    words = [f"w{k}" for k in range(400)]
    rows = [(100 - i, " ".join(words[i * 5:i * 5 + 100])) for i in range(40)]
    expected = brute_force(rows, 3, 85)
    assert {g for _, g, _ in expected.values()} == {61}
    assert result(spark, rows, 3, 85) == expected


def test_rows_without_id_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (5, "a b c d")], "doc_id long, text string")
    assert sorted((tuple(r) for r in near_duplicates(frame).collect()), key=str) == [
        (3, 1, 3, True), (3, 1, 3, True), (5, 1, 3, False), (None, 0, None, True)]


def test_empty_table(spark):
    assert result(spark, [], 3, 85) == {}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 900)] + [(7, 7), (1000, 2)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 900)}, 1000: 2, 2: 2}
