"""Small synthetic corpora, including edge cases that tend to break operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators.frames import create_local_df

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na", "pu", "ta"),
    "bb": ("sch", "ein", "ung", "über", "keit", "st"),
    "cc": ("да", "ни", "ро", "ст", "ов", "ли"),
}

# Chinese, Russian, Indonesian and gibberish. None resembles any of the synthetic languages.
FOREIGN_TEXTS = [
    "今天天气很好，我们一起去公园散步，然后在河边的小饭馆吃了午饭。",
    "Вчера вечером мы долго гуляли по набережной и разговаривали о будущем путешествии.",
    "Kemarin sore kami berjalan bersama menyusuri sungai sambil membicarakan rencana liburan.",
    "xqzj vbkw plmq zzxv qwrtp jkhg fdsx cvbq wxyz kjqv",
]

# Null and duplicate ids, texts without words, unusual whitespace, and duplicate rows.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "one"),
    (904, "no break wide\x1cfile\x85next 😀 É\x00"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (905, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
    (-906, "x" * 70_000),
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words. Texts from different seeds share no long phrase."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame, adding conflicting and dotted column names."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns(
        {name: F.lit("mine") for name in (*conflicting_cols, "odd.name")}
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
