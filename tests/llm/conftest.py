"""Shared data directory fixtures for the corpus tests. All rows are synthetic."""

import math
import random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, write_corpus

_EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "http://",
        "http://org",
        "http://ORG/",
        "http://example.org?x=/es/",
    ),
    *(
        "http://Example.ORG/es/#top",
        "http://notexample.org/es/",
        "http://a.example.org/en/17",
        "x://y://com/de/",
    ),
    *(
        "http://example.org/EN/1",
        "http://example.org:80/es/",
        "http://É.com/de/\n",
        "http://a.net/x.com/de/",
    ),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{random_text(n, 70)} {random_text(n % 3, 60)}" for n in range(12)),
        random_text("long", 30_000),
    ]
    docs = [
        (n - 3, text, rng.choice(["en", "xx", None]), rng.choice(["a", "b", None]))
        for n, text in enumerate(texts)
    ]
    vectors = [
        None,
        [None, 1.0],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [0.0, 0.0],
        *[[0.5, -0.001]] * 8,
        [-1.0, 2.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        docs,
        labels=[
            (doc_id, None if doc_id % 7 == 0 else int(len(text or "") > 400))
            for doc_id, text, *_ in docs
        ],
        pages=enumerate(_EDGE_CASE_URLS),
        embeddings=[(25 * n - 100, vector) for n, vector in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
