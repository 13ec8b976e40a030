"""Quality counts against plain Python, and rules on texts made up for the test."""

import re

import pyspark.sql.functions as F

from bookingflow.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed


PROSE = "The cat sat on the mat and looked at a bird in the tree. It was not a big bird, but it was loud.\nThen the cat went home to eat."
TEXTS = [
    None, "", " \t\n", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, PROSE, PROSE + "\n" + PROSE,
    "a a a a a a b\n\n a a a a a a b", "é ß 🙂 z\x0by\x1cq " * 3, "l1 a\nl1 a\n\nl1 a \nl2", "p q r s t u v w " + "p q r s t n " * 3,
    " ".join(f"w{i % 97}" for i in range(3000)),
]


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(7, PROSE, 0)], "doc_id long, text string, n_words int")
    got = quality.quality_report(docs).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(TEXTS[r.id]), TEXTS[r.id]
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_rules_keep_prose_and_reject_junk(spark):
    words = [f"{c}{v}x" for c in "bcdfghjklm" for v in "aeiou"]
    junk = ["$$$ ".join(words), " | ".join(words), "!! ".join(words).upper(), " ".join(words + words[::-1] + words[::2]), "the end. " * 30]  # made-up junk
    docs = spark.createDataFrame([(t, "x") for t in [PROSE, *junk]], "text string, kept string")
    assert [r.text for r in quality.keep_good(docs).collect()] == [PROSE]
    only_short = [quality.Rule("word_length", None, 9.0)]
    assert docs.select(quality.quality(F.col("text"), only_short)["kept"].alias("k")).filter("k").count() >= 4


def test_languages_without_stop_words_are_not_judged_by_them(spark):
    russian = "Кошка сидела на крыше и смотрела на птиц, которые прилетели утром из леса и сели на старое дерево у реки. "
    russian += "Потом пошёл сильный дождь, ветер качал ветки, а дети бежали домой мимо школы, смеялись громко и несли мокрые книги под куртками. "
    russian += "Вечером бабушка сварила суп, дедушка читал газету возле лампы, собака спала под столом, часы тихо стучали, снег лежал за окном до самого утра."
    polish = "Kot siedział rano pod dachem, patrzył jak ptaki lecą nad rzeką, potem spadł deszcz, więc wrócił szybko domu gdzie czekało ciepłe mleko oraz miska ryb. Wieczorem zasnął obok pieca, kiedy dzieci czytały głośno bajki"
    polish += ", babcia robiła szalik, dziadek naprawiał zegar, lampa świeciła słabo, wiatr hulał między starymi drzewami, ogień trzaskał wesoło, noc była długa."
    frame = spark.createDataFrame([(1, russian, None), (2, russian, "ru"), (3, polish, "pl"), (4, polish, "en"), (5, PROSE, None)], "doc_id int, text string, lang string")
    assert {r.id for r in quality.quality_report(frame).filter("kept").collect()} == {1, 2, 3, 5}
    assert {r.doc_id for r in quality.keep_good(frame).collect()} == {1, 2, 3, 5}
