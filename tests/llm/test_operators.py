"""Each operator against a brute-force version, a round trip or held-out accuracy, on small made-up rows with odd ones."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicflow.llm import (
    arrow_text,
    components,
    contamination,
    language_id,
    language_model,
    nearest_vectors,
    packing,
    quotations,
    repeated_passages,
    sharding,
    similarity_join,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \t\n", "one", "One TWO", "\x1c é ü  x\r\n", "!!! ... ???", "word " * 3000, "Ünïcode straße 東京 " * 5, "one <|endoftext|> two<|endoftext|>\n"]


def made_up_texts(n=60, seed=4, vocabulary=400, length=90):
    """Random texts, some of them near copies or copies of earlier ones, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, length))) for _ in range(n)]
    for i in range(0, n, 4):
        copy = texts[rng.randrange(n)].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
        texts.append(" ".join(rng.choices(words, k=7)) + " " + texts[i])
    return texts + ODD + ODD[3:6]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with further columns whose names the operators use themselves."""
    texts = made_up_texts()
    rows = [(i * 3, t, "key", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard int, spans string").repartition(3).cache()


def texts_of(documents):
    return {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}


def test_words_are_found_and_hashed_alike_wherever_they_stand():
    texts = [t for t in made_up_texts()]
    raw, at = arrow_text.utf8(pa.array(texts, pa.string()))
    found = arrow_text.words(raw, at)
    expected = [w for t in texts for w in WORD.findall(t or "")]
    assert [bytes(raw[a:b]).decode() for a, b in zip(found.start, found.end)] == expected
    assert len(set(zip(expected, found.hash.tolist()))) == len(set(expected)) == len(set(found.hash.tolist()))


def test_shards_hold_every_record_in_gapless_slots(documents):
    rows = sharding.shuffle_into_shards(documents, "doc_id", "text", 5, bucket_bytes=4000).collect()
    assert {r.record.doc_id: r.record.text for r in rows} == texts_of(documents) and len(rows) == documents.count()
    for shard in range(5):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert all(r.grown_shard in (shard, 5) for r in own)
        ids = [r.record.doc_id for r in sorted(own, key=lambda r: r.slot)]
        assert ids != sorted(ids)


def test_written_shards_read_back(spark, documents, scratch_dir):
    path = f"{scratch_dir}/shards"
    sharding.write_shards(sharding.shuffle_into_shards(documents, "doc_id", "text", 3), path)
    assert texts_of(spark.read.parquet(path)) == texts_of(documents)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.integers(-3, 4, 4) / 8] for _ in range(150)]
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [1.0, None, 0.0, 0.0], [math.nan] * 4, [1.0, 2.0]
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>").repartition(3)
    got = nearest_vectors.top_k(table, table.filter("id % 10 = 0"), 6).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in enumerate(vectors) if i not in (7, 8, 9, 10)}
    for q in range(20, 150, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:6]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert not [r for r in got if r.query_id == 10]  # no other vector has its length


def test_changed_values_are_found_only_when_consistent(spark):
    item = "If Anna buys 12 apples and then Anna gives 5 apples to her old friend Bob, how many apples does Anna have left over?"
    texts = [
        f"Some words before. {item} And after.",
        item.replace("Anna", "Clara").replace("12", "30"),
        item.replace("Anna", "Clara", 1).replace("Anna", "Dora", 1),
        "Nothing of that kind is in this text, which has a few words of its own and says so at some length.",
        *ODD,
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", None), ("c", "too short")], "item string, text string")
    found = contamination.contaminated(documents, "doc_id", "text", benchmark, "item", "text").collect()
    assert sorted((r.key, r.item, r.replaced) for r in found) == [(0, "a", False), (1, "a", True)]


def test_items_are_found_in_parts_and_whole(spark):
    items = {  # made-up benchmark items
        "name": "On the first day of spring the old teacher Bob counted 40 birds on the roof of the school near the river",
        "middle": "which of these small towns lies right at the mouth of the longest river here",
        "short": "name the longest river",
        "values": "Paris 1889 Rome 1960 Oslo 1952 Turin 2006",
        "unspaced": "最長的河流",
    }
    texts = [
        items["name"].replace("Bob", "Mary Ann").replace("40", "52"),
        items["middle"].replace("right", "just"),
        f"Please {items['short']} now",
        f"They met in {items['values']} again",
        "請問這裡最長的河流是哪一條",
        "name the river that is longest, and Rome 1960",
        items["middle"].replace("right at", "somewhere close to"),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.contaminated(documents, "doc_id", "text", spark.createDataFrame(list(items.items()), "item string, text string"), "item", "text")
    assert sorted((r.key, r.item, r.replaced) for r in found.collect()) == [
        (0, "name", True), (1, "middle", False), (2, "short", False), (3, "values", False), (4, "unspaced", False), (6, "middle", False),
    ]


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_similar_groups_equal_brute_force(documents, words, percent):
    sets = {i: shingles(t, words) for i, t in texts_of(documents).items()}
    group = linked_groups(sets, percent)
    got = similarity_join.similar_groups(documents, "doc_id", "text", words, percent).collect()
    assert {r.doc: (r.size, r.component) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def linked_groups(sets, percent):
    """The smallest id each set is connected with, by comparing all pairs."""
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("changes", "percent"), [(1, 80), (6, 80), (3, 90)])
def test_large_groups_are_verified_in_tiles(spark, monkeypatch, changes, percent):
    monkeypatch.setattr(similarity_join, "TILE_DOCUMENTS", 8)
    monkeypatch.setattr(similarity_join, "HUBS", 2)
    rng = random.Random(changes)
    texts = []
    for _ in range(70):
        words = [f"w{i}" for i in range(90)]
        for i in rng.sample(range(90), rng.randint(1, changes)):
            words[i] = f"x{rng.randrange(3)}"
        texts.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similarity_join.similar_groups(documents, "doc_id", "text", 3, percent)
    assert {r.doc: r.component for r in got.collect()} == linked_groups({i: shingles(t, 3) for i, t in enumerate(texts)}, percent)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_filters_keep_every_linked_pair_and_few_others(percent):
    rng = np.random.default_rng(percent)
    sets = [np.unique(rng.zipf(1.3, rng.integers(1, 60)) % 500) for _ in range(60)]
    sets += [np.unique(np.append(s[rng.random(len(s)) < 0.93], 7)) for s in sets]
    sets.sort(key=len)
    tile = similarity_join._Tile(pa.array([s.tolist() for s in sets], pa.list_(pa.int64())), percent)
    candidates = 0
    for x, own in enumerate(sets):
        near = tile.candidates(x, np.arange(len(sets)) < len(sets))
        alike = [y for y in range(x) if 100 * len(np.intersect1d(own, sets[y])) >= percent * len(np.union1d(own, sets[y]))]
        assert tile.verified(x, near).tolist() == alike
        candidates += len(near)
    assert candidates < len(sets) * (len(sets) - 1) / 2 / 4


def test_work_on_a_large_group_of_near_copies_is_in_proportion_to_its_size(spark):
    def rows(n):
        groups = spark.range(n).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
        placed = similarity_join._first_tiles(groups)
        assert placed.groupBy("tile", "low").count().agg(F.max("count")).first()[0] < 2 * similarity_join.TILE_DOCUMENTS
        assert similarity_join._further_tiles(placed, groups).isEmpty()  # all are connected
        return placed.count()

    assert rows(100_000) < 11 * rows(10_000)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7), (80, 90)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_likelihoods(spark, documents):
    learned = documents.selectExpr("*", "doc_id % 2 = 0 as learned")
    got = {r.doc: r for r in language_model.likelihoods(learned, "doc_id", "text", "learned").collect()}
    texts = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts_of(documents).items()}
    counts = {}
    for word in (w for i, t in texts.items() if i % 2 == 0 for w in t):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)


def test_network_gives_probabilities_and_learns_order():
    streams = np.tile(np.array([2, 3, 4, 5, 1]), (8, 60))
    counts = np.bincount(streams.ravel(), minlength=language_model.FREQUENT + 2).astype(float)
    weights = language_model.train(streams, counts, epochs=12)
    every = np.arange(len(counts))
    found, _ = language_model._outputs(weights, np.full((len(counts), language_model.HIDDEN), 0.3, np.float32), every)
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-3)
    right, wrong = (language_model.score_texts(weights, np.array(t), np.array([0, 4]))[0] for t in ([2, 3, 4, 5], [5, 2, 4, 3]))
    assert right > wrong + 5


def test_network_learns_from_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]
    n = 5000
    chosen = spark.range(n).selectExpr("id", "pmod(xxhash64(id), 1 << 30) / (1 << 30) < 0.3 as chosen").collect()
    # Only documents outside the network's starting sample have their words in order.
    rows = [(r.id, " ".join(rng.choices(words, k=240) if r.chosen else words * 20), True) for r in chosen]
    rows += [(n, " ".join(words * 20), False), (n + 1, " ".join(rng.sample(words * 20, 240)), False)]
    documents = spark.createDataFrame(rows, "doc long, text string, learned boolean").coalesce(2)
    got = {r.doc: r.score for r in language_model.likelihoods(documents, "doc", "text", "learned").filter(f"doc >= {n}").collect()}
    assert got[n] > got[n + 1] + 20
    assert language_model.vocabulary_size(1 << 36) > 8 * language_model.vocabulary_size(1 << 24)


def test_packed_pieces_put_every_token_in_one_place(documents):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(documents, "doc_id", "text", packing.ranks_file(), window=64).collect()
    for doc, text in texts_of(documents).items():
        own = sorted((r for r in rows if r.key == doc), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and sum(v < 64 for v in sequences.values()) <= documents.rdd.getNumPartitions()


@pytest.mark.parametrize("length", [12, 50])
def test_repeated_passages_equal_brute_force(documents, length):
    words = {i: WORD.findall(t or "") for i, t in texts_of(documents).items()}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][a : a + length]), i)
    got = {r.key: r for r in repeated_passages.drop_repeats(documents, "doc_id", "text", length).collect()}
    for i, own in words.items():
        cut = {b for a in range(len(own) - length + 1) if first[tuple(own[a : a + length])] < i for b in range(a, a + length)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(cut))
        assert got[i].kept == " ".join(w for b, w in enumerate(own) if b not in cut)


def test_changed_values_in_repetitive_texts_are_kept(spark):
    texts = []
    for n in range(300):  # made-up price lists, each followed by a copy with one other price
        lines = [f"the price of item{n} in our shop for this week is {i} coins" for i in range(30)]
        texts += [" ".join(lines), " ".join([*lines[:15], lines[15].replace("15 coins", "changed coins"), *lines[16:]])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kept = {r.key: r.kept for r in repeated_passages.drop_repeats(documents, "doc_id", "text").collect()}
    assert all("changed" in kept[i].split() for i in range(1, 600, 2))


def test_languages_of_mixed_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["strü", "pfe", "ung"], "cc": ["дом", "лес", "река"]}

    def text(language, n=12):
        return " ".join("".join(rng.choices(syllables[language], k=3)) for _ in range(n))

    rows = [(i, text(language), language) for i in range(30) for language in syllables]
    model = language_id.fit(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"), "text", "lang")
    mixed = [text("aa", 8) + " " + text("bb", 20), *(text(x) for x in syllables), None, "", "123 ?!"]
    got = {r.key: r for r in language_id.identify(spark.createDataFrame(list(enumerate(mixed)), "d long, text string"), "d", "text", model).collect()}
    assert [got[i].language for i in range(7)] == ["bb", "aa", "bb", "cc", "und", "und", "und"]
    assert [(s.start, s.end, s.language) for s in got[0].spans] == [(0, 8, "aa"), (8, 28, "bb")]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_letters_of_every_script_and_no_signs(spark):
    model = language_id.fit(spark.createDataFrame([("some plain words", "aa")], "text string, lang string"), "text", "lang")
    texts = ["ⴰⵣⵓⵍ", "ﺳﻼﻡ", "ｗｏｒｄ", "слово", "😀 🎉", "。、「」", "× ÷"]
    got = {r.key: r.language for r in language_id.identify(spark.createDataFrame(list(enumerate(texts)), "d long, text string"), "d", "text", model).collect()}
    assert [got[i] for i in range(7)] == ["aa"] * 4 + ["und"] * 3


def test_misspelt_insults_are_toxic(spark):
    rng = random.Random(3)
    plain = ["table", "river", "morning", "letter", "garden", "window"]
    rows = []
    for i in range(300):  # made-up sentences, every third with an insult
        words = rng.choices(plain, k=12)
        if i % 3 == 0:
            words[rng.randrange(12)] = rng.choice(["disgusting", "pathetic"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit(frame, frame.select("id", "toxic"), "id", "text", "toxic")
    texts = ["river table garden window disgustingg letter", "river table garden window morning letter", None, "", "?!"]
    got = {r.key: r.score for r in toxicity.score(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text", model).collect()}
    assert got[0] > 0.5 > got[1] and all(0 <= s <= 1 for s in got.values())


def test_threads_without_quotes(spark):
    texts = [  # a made-up exchange; both threads open with the same words
        "Hello all", "Hello all", "Fine, thanks\n\nAnn wrote:\n> hello   ALL", "And now?\nOn Monday Bob wrote:\n> Fine, thanks\n> Ann wrote:\n> > Hello all", None, "> lost words\nYes",
    ]
    messages = spark.createDataFrame([(i, i * 10, t) for i, t in enumerate(texts)], "id long, sent long, text string")
    got = {r.id: r for r in quotations.unquoted_threads(messages, "id", "sent", "text").collect()}
    assert [(got[i].conversation, got[i].parent, got[i].depth) for i in range(6)] == [(0, None, 0), (1, None, 0), (1, 1, 1), (1, 2, 2), (4, None, 0), (5, None, 0)]
    chain = [("" if i == 0 else f"> word {i - 1}\n") + f"word {i}" for i in range(21)]  # made up: each message quotes the one before
    replies = quotations.unquoted_threads(spark.createDataFrame(list(enumerate(chain)), "id long, text string"), "id", "id", "text")
    assert sorted((r.id, r.conversation, r.depth) for r in replies.collect()) == [(i, 0, i) for i in range(21)]
    assert [got[i].said for i in (2, 3, 4, 5)] == ["Fine, thanks\n\nAnn wrote:", "And now?", "", "Yes"]


def test_partial_quotes_and_equal_answers(spark):
    texts = [  # made-up exchanges that take turns
        "Shall we meet on Monday?\nI bring the maps.", "Who has the key?", "Thanks\n> I bring the maps.", "Thanks\n> Who has the key?",
        "See you\n> Thanks\n> > I bring the maps.", "Both are fine\n> Who has the key?\n\nand\n> I bring the maps.",
    ]
    messages = spark.createDataFrame([(i, i * 10, t) for i, t in enumerate(texts)], "id long, sent long, text string")
    got = {r.id: r.parent for r in quotations.unquoted_threads(messages, "id", "sent", "text").collect()}
    assert got == {0: None, 1: None, 2: 0, 3: 1, 4: 2, 5: 0}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, learned boolean, toxic int")
    model = language_id.fit(empty, "text", "lang")
    results = [
        sharding.shuffle_into_shards(empty, "doc_id", "text", 3),
        contamination.contaminated(empty, "doc_id", "text", empty, "doc_id", "text"),
        similarity_join.similar_groups(empty, "doc_id", "text"),
        language_model.likelihoods(empty, "doc_id", "text", "learned"),
        repeated_passages.drop_repeats(empty, "doc_id", "text"),
        language_id.identify(empty, "doc_id", "text", model),
        toxicity.score(empty, "doc_id", "text", toxicity.fit(empty, empty, "doc_id", "text", "toxic")),
        quotations.unquoted_threads(empty, "doc_id", "doc_id", "text"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_words_alone_are_no_benchmark_items(spark):
    documents = spark.createDataFrame([(1, "the town has no name"), (2, "12 23 34 45 56")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the"), (2, "no"), (3, "No name!"), (4, "12 23 34 45")], "item long, text string")
    assert contamination.contaminated(documents, "doc_id", "text", items, "item", "text").count() == 0


def test_of_too_many_languages_the_common_ones_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    rows = [("some plain words", "aa"), ("some more words", "aa"), ("слово и дело", "bb"), ("и слово", "bb"), ("typo", "cc")]
    assert language_id.fit(spark.createDataFrame(rows, "text string, lang string"), "text", "lang").languages == ["aa", "bb"]


def test_long_white_space_keeps_its_tokens():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.tokenizer(packing.ranks_file())
    for text in ["a" + " " * 1_000_000 + "word", "\n" * 20_000 + "é", " " * 12_000, "x" + "\t " * 9_000 + "<|endoftext|> y"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == expected.encode(text, add_special_tokens=False).ids


def test_tiles_of_one_vector_length_spread_over_tasks(spark):
    tiles = spark.range(640).selectExpr("id tile", "8 dims", "binary('') ids", "binary('') vectors")
    pairs = nearest_vectors.tile_pairs(tiles.hint("shuffle_hash"), tiles.limit(3))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put partitions as small as these together
    try:
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 640 * 3 and max(sizes) < 640 * 3 / 2


def test_components_too_large_to_scale_take_no_part(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [1.7e308]), (2, [3.0])], "id long, vector array<double>")
    got = nearest_vectors.top_k(table, table.filter("id = 0"), 5).collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 1024 * 3072)]
