"""The toxicity classifier on made-up labelled texts: accuracy on texts it has not seen."""

from __future__ import annotations

import random
import zlib

from adlake.llm import toxicity


def made_rows(n: int = 600) -> list[tuple[int, str, int]]:
    """Invented prose; a third holds one of two invented insults."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ter", "san", "vu", "ne", "por"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 400))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumpfkin", "blötzel"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    unseen = [(t, y) for i, t, y in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    guesses = toxicity.scores([t for t, _ in unseen], model) >= toxicity.THRESHOLD
    assert sum(g == bool(y) for g, (_, y) in zip(guesses, unseen)) >= 0.97 * len(unseen)


def test_odd_rows(spark):
    rows = made_rows(90)
    odd = [(None, None, "x"), (900, "", "x"), (901, "grumpfkin " * 50_000, "x"), (901, "grumpfkin", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (901, None), (3, 1), (3, 0)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 900 in ids and 901 not in ids
    assert toxicity.without_toxic(docs.limit(0), labels).collect() == []
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()


def test_scores_do_not_depend_on_neighbours():
    texts = [t for _, t, _ in made_rows(20)] + [None, ""]
    hashes = toxicity.np.arange(0, 1 << toxicity.HASH_BITS, 7)
    together = toxicity.present(texts, hashes)
    alone = [toxicity.present([t], hashes)[1].tolist() for t in texts]
    assert [together[1][together[0] == i].tolist() for i in range(len(texts))] == alone
