"""Person name lookup tables and join-based name matching over a corpus.

A *name table* has the columns ``name``, ``kind`` (``given_name`` or ``surname``), ``script`` (the
Unicode script name) and ``gender`` (``female``, ``male`` or null). It may be census-sized;
:func:`build_default_names` provides a small default. Inflected forms are derived by suffix rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    initcap,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    upper,
    when,
)

from staffledger.functions.conditions import first_match
from staffledger.llm.execution import ROW_KEY, materialize
from staffledger.llm.pii_patterns import NAME_CANDIDATE
from staffledger.operators.skew import join_summary

MAX_BROADCAST_SPELLINGS = 1_000_000
# A surrogate name must match the original name on all of these columns.
NAME_CLASS_COLUMNS = ["kind", "script", "gender"]

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Agnieszka Aisha Akiko Alexandra Alice Amanda Amelia Amina Ana Ananya Angela Anna Anne Ayşe
        Barbara Beatriz Brigitte Camille Carla Carmen Caroline Catherine Charlotte Chiara Christine
        Claire Claudia Cristina Deborah Diana Elena Elizabeth Emily Emma Eva Fatima Francesca
        Gabriela Giulia Greta Hannah Helen Ingrid Isabel Isabella Jane Jennifer Jessica Joanna Julia
        Julie Karen Katarzyna Kate Laura Leila Linda Lisa Lucia Margaret Maria Marie Marta Mary Mei
        Michelle Monika Nadia Nancy Naomi Natalia Nicole Olga Olivia Patricia Priya Rachel Rebecca
        Sabine Sakura Sandra Sara Sarah Silvia Sofia Sophie Stephanie Susan Teresa Ursula Valentina
        Yasmin Zainab
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Adam Ahmed Albert Alejandro Alexander Ali Amit Andreas Andrew Anthony Antonio Arjun Barack
        Benjamin Brian Carlos Charles Christopher Daniel David Diego Edward Emmanuel Eric Fernando
        Francisco François Gabriel George Giovanni Giuseppe Hans Hassan Henry Hiroshi Ibrahim Ivan
        Jacques James Javier João John Jonathan Jorge Joseph José Juan Kenji Kevin Klaus Kofi Lars
        Louis Luca Luis Manuel Marco Martin Matthew Mehmet Michael Miguel Mohammed Muhammad Mustafa
        Nicolas Oliver Omar Pablo Patrick Paul Pedro Peter Pierre Piotr Rahul Ravi Richard Robert
        Samuel Stefan Stephen Steven Thomas Vladimir Wei William Wolfgang Yusuf
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Оксана Ольга Светлана
        Татьяна Юлия
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай
        Сергей Юрий
    """.split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτριος Ιωάννης Κωνσταντίνος Κώστας Νικόλαος".split(),
    ("Armenian", "female"): "Անահիտ Գայանե Լուսինե Մարիամ Նարինե".split(),
    ("Armenian", "male"): "Արամ Արմեն Դավիթ Հայկ Տիգրան".split(),
    ("Arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("Arabic", "male"): "إبراهيم أحمد خالد محمد محمود مصطفى يوسف".split(),
    ("Hebrew", "female"): "אסתר יעל לאה מיכל רבקה רחל".split(),
    ("Hebrew", "male"): "אברהם דניאל יוסף יעקב יצחק משה".split(),
    ("Devanagari", "female"): "अंजलि अनीता दीपिका नेहा प्रिया सुनीता".split(),
    ("Devanagari", "male"): "अमित अर्जुन राजेश राहुल संजय सुरेश".split(),
    ("Hangul", "female"): "민서 서연 수빈 영희 은지 지은".split(),
    ("Hangul", "male"): "도윤 민수 민준 서준 지훈 철수".split(),
    ("Han", "female"): "丽华 桂英 秀兰 秀英 欣怡 雨婷".split(),
    ("Han", "male"): "俊杰 小明 建国 志强 浩然 子轩".split(),
}
# Common surnames in caseless scripts, where capitalisation cannot identify a surname.
SURNAMES = {
    "Arabic": "حداد حمدان خوري سليمان عباس منصور".split(),
    "Hebrew": "אזולאי ביטון כהן לוי פרידמן שפירא".split(),
    "Devanagari": "कुमार गुप्ता पटेल यादव वर्मा शर्मा".split(),
}

# Russian and Greek name endings by grammatical case, nominative first. The first match applies.
_DECLENSIONS = [
    ("ия", "ия ии ии ию ией ии"),
    ("я", "я и е ю ей е"),
    ("(?<=[гкх])а", "а и е у ой е"),
    ("(?<=[жчшщ])а", "а и е у ей е"),
    ("а", "а ы е у ой е"),
    ("ий", "ий ия ию ия ием ии"),
    ("й", "й я ю я ем е"),
    ("ь", "ь я ю я ем е"),
    ("(?<=[бвгдзклмнпрстфх])", " а у а ом е"),
    ("ος", "ος ου ο"),
    ("ης", "ης η η"),
    ("ας", "ας α α"),
    ("η", "η ης η"),
    ("α", "α ας α"),
]


def build_default_names(spark: SparkSession) -> DataFrame:
    """Build a name table of a few hundred common names in nine scripts."""
    name_groups = [
        *(("given_name", *key, names) for key, names in GIVEN_NAMES.items()),
        *(("surname", script, None, names) for script, names in SURNAMES.items()),
    ]
    rows = (lit([*key, " ".join(names)]) for *key, names in name_groups)
    row = col("row")
    return (
        spark.range(1)
        .select(explode(array(*rows)).alias("row"))
        .select(
            explode(split(row[len(NAME_CLASS_COLUMNS)], " ")).alias("name"),
            *(row[i].alias(column) for i, column in enumerate(NAME_CLASS_COLUMNS)),
        )
    )


def inflect_names(names: DataFrame) -> DataFrame:
    """Return one row per lower-cased name (``value``), with its class and inflected ``forms``.

    Duplicate names keep the first row when ordered by kind, script and gender.
    """
    value = col("value")

    def build_forms(ending: str, suffixes: str) -> Column:
        stem = regexp_replace(value, f"{ending}$", "")
        return transform(split(lit(suffixes), " "), lambda suffix: concat(stem, suffix))

    rules = (
        (value.rlike(f"{ending}$"), build_forms(ending, suffixes))
        for ending, suffixes in _DECLENSIONS
    )
    return (
        names.dropna(subset=["name", "kind"])
        .groupBy(lower("name").alias("value"))
        .agg(F.min(struct(*NAME_CLASS_COLUMNS)).alias("class"))
        .select("value", "class.*", first_match(rules, array(value)).alias("forms"))
    )


def build_name_forms(names: DataFrame) -> DataFrame:
    """Explode the output of :func:`inflect_names` into one row per distinct ``form``.

    Each row has the name's columns and its grammatical ``case``. A form shared by several cases or
    names resolves to the lowest case index.
    """
    return (
        names.select(
            "value", *NAME_CLASS_COLUMNS, posexplode("forms").alias("case", "form")
        )
        .groupBy("form")
        .agg(F.min(struct("case", "value", *NAME_CLASS_COLUMNS)).alias("name"))
        .select("form", "name.*")
    )


def find_listed_names(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each text's matched name spellings (``listed``) and the unambiguous subset (``sure``).

    Texts without matches are omitted. A name is ambiguous if it appears in lower case in at least
    as many texts as it appears capitalised, meaning it is also a common word, like "Will" or
    "Rose". Ambiguous names only count when accompanied by a surname.
    """
    form, spelling = col("form"), col("spelling")
    case_variants = array_distinct(array(form, initcap(form), upper(form)))
    spellings = materialize(
        forms.select("form", explode(case_variants).alias("spelling"))
    )
    if spellings.count() <= MAX_BROADCAST_SPELLINGS:
        spellings = broadcast(spellings)
    candidates = regexp_extract_all("text", lit(NAME_CANDIDATE), 0)
    tokens = explode(concat(candidates, split("text", " "))).alias("spelling")
    matches = join_summary(
        texts.select(*ROW_KEY, tokens), spellings, ["spelling"], "inner"
    )
    distinct_matches = materialize(matches.distinct())

    is_capitalised = spelling == initcap(form)
    is_lower = (spelling == form) & ~is_capitalised
    is_unambiguous = count_if(is_lower) < count_if(~is_lower)
    form_flags = distinct_matches.groupBy("form").agg(is_unambiguous.alias("is_sure"))
    return (
        join_summary(distinct_matches.filter(~is_lower), form_flags, ["form"], "inner")
        .filter(is_capitalised | col("is_sure"))
        .groupBy(ROW_KEY)
        .agg(
            collect_set(spelling).alias("listed"),
            collect_set(when(col("is_sure"), spelling)).alias("sure"),
        )
    )
