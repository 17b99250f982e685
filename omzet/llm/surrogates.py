"""Replace personal data by surrogates that read alike.

E-mail and IP addresses, phone and card numbers and titled names are found by one pattern; a
name found with a title is also replaced where it stands without one in the same document.
Each distinct entity gets one keyed surrogate, whatever its spelling, so mentions of the same
person or number still agree; surrogates that meet another surrogate or a real entity are
drawn again, so different ones stay apart. Numbers keep their punctuation, names their title,
gender and script.

Not found are names that never stand with a title in their document, and phone numbers without
an area code, or with neither punctuation, country code nor leading zero.

Only Spark's own functions run. Null texts stay null. Document ids may be null
or repeat; every row is worked on alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omzet.session import job_folder

_MEN = r"Mr|Mister|Sir|Herrn?|Señor|Sr|Don|Monsieur|M(?=\.)|господин"
_WOMEN = "Mrs|Ms|Miss|Frau|Fräulein|Señora|Señorita|Sra|Srta|Doña|Madame|Mme|Mademoiselle|Mlle|госпожа"
_ANYONE = "Mx|Dr|Dra|Doctor|Doctora|Doktor|Docteur|Prof|Professor|Professeur|Profesora?|доктор|профессор"
_TITLES = rf"(?:(?:{_MEN}|{_WOMEN}|{_ANYONE})(?!\p{{L}})\.? )++"
_NAME = r"(?:(?:von|van|der|den|de|del|la|du|di|da|zu) ){0,3}(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
_CARD = (
    r"[0-9]{4}(?:[ -]?[0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}"
    r"|3[0689][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{4}"
    r"|4[0-9]{12}|[456][0-9]{3}(?:[ -]?[0-9]{4}){3}[ -]?[0-9]{3}|(?:5[0678]|6[0-9])[0-9]{15,16}"
)
_PHONE = (
    r"(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    # With a country code: any grouping. Without: the groupings of France, Britain, Germany and Spain.
    r"|\+[0-9]{8,15}|\+[0-9](?:[ ./-]?[()]?[ ]?[0-9]){7,12}"
    r"|0[1-9](?<gap>[ .-]?)[0-9]{2}(?:\k<gap>[0-9]{2}){3}|0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}"
    r"|[679][0-9]{2}(?! 000)[ -][0-9]{3}[ -][0-9]{3}"
)
ENTITY = (
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    r"|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
    rf"|(?<![0-9A-Za-z])(?=[+(0-9])(?:{_CARD}|{_PHONE})(?![0-9A-Za-z])"
    rf"|(?<![\p{{L}}.])(?=[A-Zгдп]){_TITLES}{_NAME}(?: (?:\p{{Lu}}\. )?{_NAME})?"
)
_FIRST_NAMES = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Hugo Jonas Leo Marco Noah Oscar Paul Simon Tom Victor",
    ("woman", "latin"): "Anna Bella Clara Diana Emma Flora Greta Helen Ida Julia Laura Maria Nina Olga Rosa Sara",
    ("person", "latin"): "Alex Andrea Charlie Chris Dominique Eike Jona Kim Luca Mika Noa Robin Sam Sascha Toni Yael",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Юрий",
    ("woman", "cyrillic"): "Алла Белла Вера Галина Дарья Ева Жанна Зоя Инна Кира Лидия Мария Нина Ольга Раиса Яна",
    ("person", "cyrillic"): "Валя Витя Женя Лёша Мика Миша Никита Паша Саша Сима Слава Тоша Шура Юля Юра Яша",
}


def _described(match: Column) -> dict[str, Column]:
    """What kind of entity a match is, and the spelling-free form that identifies it."""
    title = F.regexp_extract(match, f"^{_TITLES}", 0)
    named = title != ""
    kind = (
        F.when(match.contains("@"), "email")
        .when(title.rlike(rf"(?<!\p{{L}})(?:{_MEN})(?!\p{{L}})"), "man")
        .when(title.rlike(rf"(?<!\p{{L}})(?:{_WOMEN})(?!\p{{L}})"), "woman")
        .when(named, "person")
        .when(match.rlike(r"^([0-9]{1,3}\.){3}[0-9]{1,3}$"), "address")
        .when(match.rlike(f"^(?:{_CARD})$"), "card")
        .otherwise("phone")
    )
    name = F.substring(match, F.length(title) + 1, F.length(match))
    form = (
        F.when(kind.isin("email", "address"), F.lower(match))
        .when(named, F.lower(name))
        # Ten digits grouped as in North America are the same number with and without its country code.
        .when(match.rlike(r"^\(?[2-9][0-9]{2}[) .-]+[0-9]{3}[ .-][0-9]{4}$"), F.concat(F.lit("1"), F.regexp_replace(match, "[^0-9]", "")))
        .otherwise(F.regexp_replace(match, "[^0-9]", ""))
    )
    return {"kind": kind, "form": form, "title": title}


def _drawn(key: str) -> Column:
    """The surrogate's identifying form for (kind, form, attempt)."""
    hashed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "form", F.col("attempt").cast("string")), 256)
    digits = F.translate(hashed, "abcdef", "012345")
    letters = F.translate(hashed, "0123456789abcdef", "aeioubdfgklmnrst")
    octet = lambda i: (F.conv(F.substring(hashed, i, 2), 16, 10)).cast("string")
    cyrillic = F.col("form").rlike(r"\p{IsCyrillic}")
    pick = (F.conv(F.substring(hashed, 1, 1), 16, 10)).cast("int")
    first = F.coalesce(
        *(
            F.when((F.col("kind") == kind) & (cyrillic if script == "cyrillic" else ~cyrillic), F.get(F.split(F.lit(names), " "), pick))
            for (kind, script), names in _FIRST_NAMES.items()
        )
    )
    surname = F.initcap(
        F.when(cyrillic, F.translate(F.substring(hashed, 2, 7), "0123456789abcdef", "аеиоубдфгклмнрст")).otherwise(F.substring(letters, 2, 7))
    )
    whole_name = F.when(F.col("form").contains(" "), F.concat_ws(" ", first, surname)).otherwise(surname)
    size = F.length("form")
    return (
        F.when(F.col("kind") == "email", F.concat(F.substring(letters, 1, 12), F.lit("@example.org")))
        .when(F.col("kind") == "address", F.concat_ws(".", F.lit("10"), octet(1), octet(3), octet(5)))
        .when(F.col("kind").isin("man", "woman", "person"), whole_name)
        # The leading digits tell the country or the card's network.
        .otherwise(F.concat(F.expr("left(form, greatest(length(form) - 10, 1))"), F.left(digits, F.least(size - 1, F.lit(10)))))
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, form), no two alike and none a real entity.

    Colliding draws are repeated with the next attempt until none is left; each round is
    written to the shared folder.
    """
    spark, folder, step = entities.sparkSession, job_folder(entities.sparkSession, "surrogates"), 0
    table = entities.select("kind", "form").distinct().withColumn("attempt", F.lit(0))
    while True:
        table.withColumn("surrogate", _drawn(key)).write.parquet(f"{folder}/{step}")
        table = spark.read.parquet(f"{folder}/{step}")
        first = table.groupBy("kind", F.lower("surrogate").alias("taken")).agg(F.min("form").alias("first"))
        real = table.select("kind", F.col("form").alias("taken"), F.lit(True).alias("real"))
        checked = (
            table.withColumn("taken", F.lower("surrogate"))
            .join(first, ["kind", "taken"])
            .join(real, ["kind", "taken"], "left")
            .withColumn("again", F.col("real").isNotNull() | (F.col("form") != F.col("first")))
        )
        if checked.filter("again").isEmpty():
            return table.select("kind", "form", "surrogate")
        step += 1
        table = checked.select("kind", "form", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _spelled(match: Column, digits: Column) -> Column:
    """The match with its digits replaced in turn."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(match)),
            lambda i: F.when(
                F.substring(match, i, F.lit(1)).rlike("[0-9]"),
                F.substring(digits, F.length(F.regexp_replace(F.substring(match, F.lit(1), i), "[^0-9]", "")), F.lit(1)),
            ).otherwise(F.substring(match, i, F.lit(1))),
        ),
        "",
    )


def _name_words(place: Column, match: Column, title: Column, surrogate: Column) -> Column:
    """(place, word, its surrogate) for each word of a titled name."""
    words = F.filter(F.split(F.substring(match, F.length(title) + 1, F.length(match)), " "), lambda w: w.rlike(r"^\p{Lu}.*\p{L}$"))
    new = F.split(surrogate, " ")
    return F.transform(
        words,
        lambda w, i: F.struct(place.alias("place"), w.alias("word"), F.when(i == F.size(words) - 1, F.element_at(new, -1)).otherwise(new[0]).alias("new")),
    )


def _untitled(text: Column, names: Column) -> Column:
    """The text with the words of ``names`` (a map) replaced, and the number of names they make up."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+(?:['’-]\p{Lu}\p{L}+)*|\P{L}+"), F.lit(0))
    held = lambda word: F.coalesce(F.map_contains_key(names, word), F.lit(False))
    starts = F.filter(words, lambda w, i: held(w) & ~((i > 1) & (F.get(words, i - 1) == " ") & held(F.coalesce(F.get(words, i - 2), F.lit("")))))
    return F.struct(F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(names, w), w)), "").alias("text"), F.size(starts).alias("n"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text) with surrogates in the texts, and how many were put in."""
    docs = docs.select("doc_id", "text")
    numbered = docs.filter(F.col("text").rlike(ENTITY)).withColumn("row", F.monotonically_increasing_id())
    found = numbered.select(
        "row",
        "doc_id",
        F.posexplode(
            F.arrays_zip(F.split("text", ENTITY, -1).alias("between"), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("match"))
        ).alias("place", "part"),
    )
    found = found.select("row", "doc_id", "place", "part.between", "part.match")
    found = found.withColumns(_described(F.col("match")))
    surrogates = surrogate_table(found.filter("match IS NOT NULL"), key)
    digits, named = F.col("kind").isin("phone", "card"), F.col("kind").isin("man", "woman", "person")
    spelled = _spelled(F.col("match"), F.expr("right(surrogate, length(regexp_replace(match, '[^0-9]', '')))"))
    new = F.when(digits, spelled).otherwise(F.concat("title", "surrogate"))
    words = F.when(named, _name_words(F.col("place"), F.col("match"), F.col("title"), F.col("surrogate")))
    whole = (
        found.join(surrogates, ["kind", "form"], "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "between", F.coalesce(new, F.lit("")).alias("new")))).alias("parts"),
            F.sort_array(F.flatten(F.collect_list(words))).alias("names"),
            F.count("match").alias("n"),
        )
    )
    # A word of several names stands for the first of them.
    distinct = F.array_distinct("names.word")
    first = F.transform(distinct, lambda w: F.element_at(F.col("names.new"), F.array_position(F.col("names.word"), w).cast("int")))
    named_parts = F.transform("parts", lambda p: F.struct(_untitled(p["between"], F.col("by_word")).alias("left"), p.new.alias("new")))
    plain_parts = F.transform("parts", lambda p: F.struct(F.struct(p["between"].alias("text"), F.lit(0).alias("n")).alias("left"), p.new.alias("new")))
    replaced = (
        whole.withColumn("by_word", F.map_from_arrays(distinct, first))
        .withColumn("parts", F.when(F.size("names") > 0, named_parts).otherwise(plain_parts))
        .select(
            "doc_id",
            F.array_join(F.transform("parts", lambda p: F.concat(p.left.text, p.new)), "").alias("text"),
            (F.col("n") + F.aggregate("parts", F.lit(0), lambda n, p: n + p.left.n)).alias("n_replaced"),
        )
    )
    clean = docs.filter(~F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))).withColumn("n_replaced", F.lit(0).cast("long"))
    return clean.unionByName(replaced)
