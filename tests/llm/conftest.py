import os
import random

import pytest

# Python workers of the session import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string, point int"


def invented_texts(seed=3, count=150):
    """Made-up texts: prose, exact and near copies, shared lines and passages, and odd cases."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ka", "lo", "mi", "Re", "sü", "tan", "o"]) for _ in range(draw.randint(1, 4))) for _ in range(900)]
    sentence = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [sentence(12) for _ in range(6)]
    texts = [None, "", " \t\n", "\n\n", "a", "x y", "é" * 9, "é" * 10, "é" * 10, "word " * 400, "word " * 400, "nospace" * 300]
    while len(texts) < count:
        kind = draw.random()
        if kind < 0.15 and len(texts) > 20:
            texts.append(texts[-draw.randint(1, 5)])
        elif kind < 0.3 and texts[-1] and len(texts[-1]) > 500:
            parts = texts[-1].split(" ")
            parts[draw.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
        else:
            lines = [sentence(draw.randint(1, 40)) for _ in range(draw.randint(1, 12))]
            if kind > 0.6:
                lines.insert(draw.randint(0, len(lines)), "  " + draw.choice(shared).upper() + "\t" if kind > 0.8 else draw.choice(shared))
            if kind > 0.9:
                lines[0] += " " + draw.choice(shared) + " " + sentence(3)
            texts.append("\n".join(lines))
    return texts


@pytest.fixture(scope="session")
def rows():
    """Rows with further columns whose names the operators use themselves."""
    return [(i * 3, t, ["en", "fr", None][i % 3], [None, "b", "a", "ä"][i % 4 if i % 2 else 1], "mine", None, 7) for i, t in enumerate(invented_texts())]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
