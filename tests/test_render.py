"""Rendered documents: one text per document, complete and escaped."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.text import html_escape


def test_markup_characters_are_escaped(spark):
    # Made-up text with markup characters, to check escaping.
    df = spark.createDataFrame([('<b>Tom & "Jerry"</b>',)], "t string")
    assert df.select(html_escape(F.col("t"))).first()[0] == "&lt;b&gt;Tom &amp; &quot;Jerry&quot;&lt;/b&gt;"
