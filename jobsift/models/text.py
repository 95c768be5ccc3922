"""Text features shared by the learned models: cleaned words, hashed term frequencies, IDF."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashed vocabulary size of the text features.
NUM_FEATURES = 1 << 18


def clean_text(*cols: Column) -> Column:
    """Lower-cased text of the columns, tags removed, common entities spelled out as spaces."""
    joined = F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])
    no_tags = F.regexp_replace(joined, r"<[^>]*>", " ")
    no_refs = F.regexp_replace(no_tags, r"&[#a-zA-Z0-9]+;?", " ")
    return F.lower(no_refs)


def text_classifier(label_col: str, text_col: str = "text", max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Word tokens -> hashed TF -> IDF -> multinomial logistic regression on an indexed label."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol=text_col, outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial"),
        ]
    )
