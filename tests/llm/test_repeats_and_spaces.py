"""Corpora with many copies of few texts, texts of white space, and many credentials in one text. All are made up for the tests."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import credentials, jobs, language, packing, quality

ENGLISH = "the weather in the north was better than they had thought and the boats went out again with the tide "
GERMAN = "das wetter im norden war besser als sie gedacht hatten und die boote fuhren mit der flut wieder hinaus "


def test_language_with_one_text_in_thousands_of_copies_is_learned(spark):
    rows = [(i, ENGLISH * 3, "en") for i in range(3000)] + [(i, GERMAN * 3, "de") for i in range(3000)] + [(-1, None, "fr"), (-2, "x", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    assert model.predict(pa.array([GERMAN, ENGLISH, "", None, "½ ² Ⅷ ① 12 _", "½ a"]))[0][:5] == ["de", "en", "und", "und", "und"]


def test_sample_of_a_language_is_bounded_and_repeats(spark):
    rows = [(f"text number {i} of many", "en") for i in range(500)] * 2
    df = spark.createDataFrame(rows, "text string, lang string")
    a, b = (language.learn_languages(df.repartition(n), per_language=20) for n in (2, 7))
    assert (a.masks == b.masks).all()


def test_quality_with_two_texts_in_thousands_of_copies(spark):
    junk = "BUY NOW!!! $$$ CHEAP ### FREE $$$ CLICK ### WIN $$$ " * 5
    good = "The boats went out with the tide. They came back in the evening, and the harbour was quiet again. " * 3
    df = spark.createDataFrame([(i, junk if i % 2 else good) for i in range(4000)], "doc_id long, text string")
    bad, fine = quality.quality(pa.array([junk, good]), quality.train_quality(df))
    assert bad < 0.5 < fine


@pytest.mark.parametrize("space", [" ", "\n", "\t ", " ", "\x1f"])
def test_long_white_space_is_encoded_like_short(space):
    encoding = packing.load_encoding(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for run in (space * 999, space * 1500, space * 1500 + " ", space * 1500 + "\n"):
        for text in (f"word{run}next", f"{run}.", f"a{run}", run, f"{run}1{run}<|endoftext|>{run}é"):
            assert encoding.encode(text, special=True).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_million_spaces(spark):
    text = "a" + " " * 1_000_000 + "b"
    start = time.monotonic()
    [piece, *_] = packing.token_ids(spark.createDataFrame([(1, text)], "doc_id long, text string"), jobs.tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    ids = np.frombuffer(piece["ids"], "<u4")
    encoding = packing.load_encoding(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert encoding.split.decode(ids[:-1].tolist()) == text
    assert time.monotonic() - start < 60


def test_many_credentials_in_one_text():
    rng = random.Random(1)
    values = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(20_000)]
    model = credentials.infer_formats(values[:300])
    text = " ".join(v if i % 2 else v.upper() for i, v in enumerate(values))
    start = time.monotonic()
    spans = credentials.find_spans(text, model)
    assert sum(kind == "hex" for kind, _, _ in spans) >= 10_000
    assert time.monotonic() - start < 20
