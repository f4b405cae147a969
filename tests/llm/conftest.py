import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with every odd case: nulls, empty and repeated rows, copies, long texts."""
    import random
    r = random.Random(3)
    word = lambda: "".join(r.choice("aeiorstln") for _ in range(r.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(300).split(), text(60)
    edited = lambda n: " ".join(word() if r.random() < n / 300 else w for w in base)
    rows = [(i, text(r.randint(1, 200))) for i in range(60)]
    rows += [(60 + i, edited(i % 14)) for i in range(40)]
    rows += [(100 + i, f"{text(80)} {passage}\n{text(70)}") for i in range(10)]
    rows += [(110, None), (111, ""), (112, " \t\n"), (113, "One two"), (114, "one TWO"), (115, "é" * 3000), (116, text(30_000))]
    rows += [rows[5], rows[110]]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, i) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, component long")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
