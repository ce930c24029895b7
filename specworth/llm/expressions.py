"""Spark SQL expression builders for row-level text processing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def split_words(text: str) -> str:
    """Return SQL that splits a text into words on ASCII whitespace."""
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases A to Z and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def word_shingles(words: str, length: int, function: str = "") -> str:
    """Return SQL for space-joined ``length``-word shingles, optionally mapped by ``function``."""
    next_words = "".join(
        f", get({words}, at + {offset})" for offset in range(1, length)
    )
    shingles = f"transform({words}, (word, at) -> {function}(concat_ws(' ', word{next_words})))"
    return f"slice({shingles}, 1, greatest(size({words}) - {length - 1}, 0))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns_evaluated_once(
    df: DataFrame, **expressions: Column | str
) -> DataFrame:
    """Add columns in order, guaranteeing that each is evaluated only once per row.

    Spark may inline an ordinary column into a lambda that references it, which would, for example,
    re-tokenize a text for every word. It never inlines the output of a generator.
    """
    for name, expression in expressions.items():
        column = expr(expression) if isinstance(expression, str) else expression
        df = df.withColumn(name, explode(array(column)))
    return df
