"""Default stop words: Spark ML's built-in Russian and English lists."""

from __future__ import annotations

import glob
import os
import zipfile
from functools import lru_cache

LANGUAGES = ("russian", "english")


def _from_spark_jar(language: str) -> list[str]:
    """The word file shipped inside Spark's ML jar (no running JVM needed)."""
    import pyspark
    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    for jar in jars:
        with zipfile.ZipFile(jar) as z:
            name = f"org/apache/spark/ml/feature/stopwords/{language}.txt"
            if name in z.namelist():
                return [w.strip() for w in z.read(name).decode("utf-8").splitlines() if w.strip()]
    raise FileNotFoundError(f"no {language} stop words in the Spark ML jar")


@lru_cache(maxsize=None)
def default_stop_words() -> tuple[str, ...]:
    """Russian plus English stop words shipped with Spark's StopWordsRemover."""
    from pyspark import SparkContext
    words: list[str] = []
    if SparkContext._active_spark_context is not None:
        from pyspark.ml.feature import StopWordsRemover
        for lang in LANGUAGES:
            words += StopWordsRemover.loadDefaultStopWords(lang)
    else:
        for lang in LANGUAGES:
            words += _from_spark_jar(lang)
    return tuple(sorted({w.lower() for w in words}))
