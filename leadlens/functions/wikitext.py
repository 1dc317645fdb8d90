"""Column functions that cut and clean the lead section of wikitext.

All rewrites are Java regular expressions evaluated by Spark, so the whole
cleaning runs inside generated code with no Python worker.  The flag ``(?d)``
makes ``.`` stop only at ``\\n`` (a carriage return is an ordinary character),
and ``(?s)`` lets a match span lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where a lead ends: the first section heading, else the first category link.
SECTION_MARK = "=="
CATEGORY_MARK = "[[Category:"

# The markup rewrites, in the order they are applied: (pattern, replacement).
MARKUP_REWRITES = [
    (r"(?s)<ref.*?</ref>", ""),                    # paired references
    (r"(?s)<ref.*?/>", ""),                        # self-closing references
    (r"(?d)<!--.*?-->", ""),                       # editor comments on one line
    (r"(?d)\{.*\}", ""),                           # templates, greedy within a line
    (r"(?d)\[\[File:.*?\]\]", ""),                 # embedded files
    (r"(?d)\[\[Image:.*?\]\]", ""),                # embedded images
    (r"\[\[(?:[^\]|]*\|)?([^\]|]*)\]\]", "$1"),    # links become their label
    (r"'{2,3}", ""),                               # bold and italic marks
    (r"\n", ""),                                   # newlines, nothing put back
    (r'(?d)".*?"', ""),                            # double-quoted spans
]

# The cleaning pass is applied this many times: multi-line templates and
# comments only match once the first pass has joined their lines.
CLEAN_PASSES = 2

# Characters deleted before measuring length: neither an ASCII word character
# nor white space.  Then runs of two or more white-space characters become one
# space.
NON_WORD = r"[^\w\s]"
MULTI_SPACE = r"\s{2,}"

# A token for tagging: a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_section(text: Column | str) -> Column:
    """Text before the first '=='; failing that, before '[[Category:'; else all."""
    t = _col(text)
    return (F.when(F.instr(t, SECTION_MARK) > 0, F.substring_index(t, SECTION_MARK, 1))
             .when(F.instr(t, CATEGORY_MARK) > 0, F.substring_index(t, CATEGORY_MARK, 1))
             .otherwise(t))


def clean_markup(text: Column | str, passes: int = CLEAN_PASSES) -> Column:
    """Apply the markup rewrites in order, ``passes`` times."""
    out = _col(text)
    for _ in range(passes):
        for pattern, replacement in MARKUP_REWRITES:
            out = F.regexp_replace(out, pattern, replacement)
    return out


def overview_of(text: Column | str) -> Column:
    """The cleaned lead of an article's wikitext."""
    return clean_markup(lead_section(text))


def strip_punctuation(text: Column | str, unicode: bool = False) -> Column:
    """Delete non-word characters and collapse white space.

    By default word characters are ASCII ``[A-Za-z0-9_]``, so accented
    letters are deleted too; ``unicode=True`` keeps letters and digits of
    every script.
    """
    flag = "(?U)" if unicode else ""
    return F.regexp_replace(F.regexp_replace(_col(text), flag + NON_WORD, ""),
                            flag + MULTI_SPACE, " ")


def letter_tokens(text: Column | str) -> Column:
    """Array of the maximal runs of letters in the text, in order."""
    return F.regexp_extract_all(_col(text), F.lit(LETTER_RUN), 0)
