"""Guess a video's primary audio language from its title, description and tags.

A multinomial naive Bayes model over hashed word and character n-gram counts, trained with Spark
ML on videos whose language is known and that are not held out. Tokenising, hashing, training and
scoring all run as distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def language_label(lang) -> F.Column:
    """Primary language subtag in lower case ('en-US' -> 'en'); NULL when unknown."""
    return F.lower(F.split(lang, "-", 2)[0])


def held_out(video_id) -> F.Column:
    """Videos whose ID ends in an upper-case letter A..M are kept out of training."""
    return F.substring(video_id, -1, 1).rlike("^[A-M]$")


def audio_language_guess(dim_video: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Per video: its label (if known), whether it is held out, and the predicted label."""
    v = dim_video.join(dim_language, "lang_id", "left").select(
        "video_id",
        language_label(F.col("default_audio_language")).alias("label"),
        held_out(F.col("video_id")).alias("held_out"),
        F.concat_ws(" ", F.coalesce("video_title", F.lit("")), F.coalesce("video_description", F.lit("")),
                    F.concat_ws(" ", F.coalesce("tags", F.array().cast("array<string>")))).alias("text"),
    )
    train = v.where(F.col("label").isNotNull() & ~F.col("held_out"))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[\\s\\p{Punct}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", toLowercase=True, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=FEATURES)
    tf_c = HashingTF(inputCol="trigrams", outputCol="tf_c", numFeatures=FEATURES)
    feats = VectorAssembler(inputCols=["tf_w", "tf_c"], outputCol="features")
    featurize = Pipeline(stages=[words, chars, trigrams, tf_w, tf_c, feats])
    index = StringIndexer(inputCol="label", outputCol="label_idx").fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=0.1)
    model = Pipeline(stages=[featurize, index, nb]).fit(train)
    # Scoring needs only the features, so unlabelled and held-out videos are scored the same way.
    scoring = Pipeline(stages=[featurize]).fit(train).transform(v)
    scored = model.stages[-1].transform(scoring)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
    return back.transform(scored).select("video_id", "label", "held_out", "predicted")
