"""leadlens: measure how a biography corpus describes women and men, on Spark.

The library builds a corpus of cleaned article leads from a person index, an
entity dump and an article dump; extracts lexicon adjectives and
gender-neutralised nouns; describes representation, length and subjectivity by
gender and occupation; and tests for different description by predicting
gender from words on occupation-matched samples.  Every step is a DataFrame
transformation, so the work stays distributed from the raw dumps to the
summary tables.
"""

MALE = "Q6581097"
FEMALE = "Q6581072"
