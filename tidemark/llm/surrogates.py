"""Personal data replaced by surrogates that read like the original.

E-mail addresses, phone and card numbers, IP addresses and credentials are found by one pattern,
people by a title before their name.  Each distinct entity gets a replacement derived from a secret
key: of the same kind, in the same format and script, for given names of the same gender.  The same
entity gets the same surrogate in every document, however it is punctuated, and a phone number also
with and without its country code.  Entities whose surrogate is taken, or equals a real entity, are
given another until all are distinct.

Given names and surnames are entities of their own.  Once a document names "Mr. Otto Stone", each
"Otto" and "Stone" in it is replaced alike, with or without a title, so all mentions still point to
one person; a capitalised common word that is spelled like one of its names changes with them.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import kept, read_table

KEY = "change-me"  # default for trials; pass a secret of your own to keep surrogates from being retraced

# What comes before the part that is replaced, per kind; the order decides when several match.
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа)"
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин|господин)"
LETTER = r"[\p{L}\p{M}]"
NAME = rf"\p{{Lu}}(?:{LETTER}++|(?=['’-]\p{{Lu}}))(?:['’]{LETTER}{{2,}}+|-\p{{Lu}}{LETTER}*+)*+"  # "O'Brien", "Jean-Luc"; not the end of "Stone's"
LONE_NAME = rf"(?<!{LETTER}){NAME}"
TITLE = rf"(?=[FHMSГг])(?<!{LETTER})(?:{FEMALE}|{MALE})\.? "  # the first letters alone rule most places out
TITLED = rf"{TITLE}{NAME}(?: {NAME})?"
LABELLED = r"(?i:password|passwd|pwd|secret|token|api_?key)"
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": LABELLED + r" ?[=:] ?[\"']?[^\s\"']{6,}+",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<![\d+])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
}
PATTERN = "|".join(pattern.replace(r"([ -]?)", r"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>") for pattern in KINDS.values())
# Every match holds one of these, and looking for them is much faster than matching the pattern.
SUSPECT = r"[0-9@=:]|AKIA|ASIA"
LABELS = {  # kept as it stands
    "secret": "^" + LABELLED + r" ?[=:] ?[\"']?",
    "access_key": "^(?:AKIA|ASIA)",
    "card": r"^\d",
    "phone": r"^\+\d{1,3}[ .-]?(?=\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}$)",
}
ENDINGS = {"email": r"\.[A-Za-z0-9-]+$"}

# Characters that stand in for each class of character, so that script and case stay.
ALPHABETS = [
    (r"[0-9]", "0123456789"),
    (r"[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    (r"[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"[а-яё]", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"[А-ЯЁ]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    (r"\p{Ll}", "àáâäçèéêëíîïñóôöúûü"),
    (r"\p{Lu}", "ÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"),
    (r"\p{IsHan}", "天地人山水火木金土日月星雨花草石田中大"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "あいうえおかきくけこさしすせそたちつてと"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
    (r"\p{N}", "0123456789"),
]
NAMES = ["female_given", "male_given", "surname"]
SALTS = 32
PHONE_DIGITS = [(r"[0-9]", "23456789")]
SYMBOLS = [(r"[^\p{L}\p{N}]", "!#$%&*+-/:;=?@^_~")]
GIVEN = {
    ("female_given", "latin"): "Anna Clara Elena Emma Helen Irene Julia Laura Maria Nora Sara Vera",
    ("male_given", "latin"): "Adam Bruno Carl David Felix Hugo Leon Martin Oscar Paul Simon Victor",
    ("female_given", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("male_given", "cyrillic"): "Антон Борис Виктор Иван Лев Олег Павел Роман",
}
GIVEN_ENDINGS = {("female_given", "latin"): "a", ("male_given", "latin"): "o", ("female_given", "cyrillic"): "а", ("male_given", "cyrillic"): "ий"}
SYLLABLES = {"latin": "ba den fel gor han kel lin mar nor pel ros sen tor val wen zan", "cyrillic": "ба вен гор дал зор кин лом мар нев пол рос сев тур фед хол чен"}


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _kind(mention: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        found = F.when(mention.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def _edge(kind: Column, mention: Column, patterns: dict[str, str]) -> Column:
    """The part of a mention that is kept as it stands."""
    found = F.lit("")
    for name, pattern in patterns.items():
        found = F.when(kind == name, F.regexp_extract(mention, pattern, 0)).otherwise(found)
    return found


def _noise(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), kind, entity, attempt.cast("string")), 512)


def _draw(noise: Column, i: Column, size: Column | int) -> Column:
    """The ``i``-th pseudo-random number below ``size``."""
    return (F.conv(F.substr(noise, (i * 3) % 120 + 1, F.lit(4)), 16, 10).cast("int") % size).cast("int")


def _pick(alphabet: str, noise: Column, i: Column) -> Column:
    return F.substr(F.lit(alphabet), _draw(noise, i, len(alphabet)) + 1, F.lit(1))


def _pick_word(words: Column, noise: Column, i: Column) -> Column:
    """One of the words between blanks."""
    return F.element_at(F.split(words, " "), _draw(noise, i, F.size(F.split(words, " "))) + 1)


def _restyled(body: Column, noise: Column, alphabets: list[tuple[str, str]] = ALPHABETS, spaced: bool = False) -> Column:
    """Each letter and digit replaced within its class; the n-th always in the same way.

    With ``spaced``, punctuation between them does not count.
    """

    def replaced(character: Column, i: Column) -> Column:
        def at(place: Column) -> Column:
            new = character
            for pattern, alphabet in reversed(alphabets):
                new = F.when(character.rlike(pattern), _pick(alphabet, noise, place)).otherwise(new)
            return new

        return _let(F.length(F.regexp_replace(F.substr(body, F.lit(1), i), r"[^\p{L}\p{N}]", "")), at) if spaced else at(i)

    return F.array_join(F.transform(F.split(body, ""), replaced), "")


def _secret(body: Column, noise: Column) -> Column:
    """A secret restyled; where most of it is symbols, they are replaced as well."""
    symbols = F.length(F.regexp_replace(body, r"[\p{L}\p{N}]", ""))
    return F.when(symbols * 2 > F.length(body), _restyled(body, noise, ALPHABETS + SYMBOLS)).otherwise(_restyled(body, noise))


def _longer(new: Column, noise: Column, attempt: Column) -> Column:
    """One more character in front for each attempt, so that short values do not run out of surrogates."""
    return F.concat(F.substr(noise, F.lit(121), attempt), new)


def _with_check_digit(label: Column, body: Column) -> Column:
    """A card number's last digit set so that the Luhn sum is right."""
    digits = F.split(F.regexp_replace(F.concat(label, body), r"\D", ""), "")
    doubled = F.transform(F.slice(digits, 1, 15), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    check = F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, d: total + d), F.lit(10))
    return F.concat(F.substr(body, F.lit(1), F.length(body) - 1), check.cast("string"))


def _name(kind: Column, name: Column, noise: Column, attempt: Column) -> Column:
    """A surname of the same script, or a given name of the same script and gender.

    Each attempt adds a syllable, so that there are always more names than the corpus has.  Given
    names grow a second part: "Anna", then "Anna-Torgora".
    """

    def of_script(script: str) -> Column:
        made = lambda count: F.initcap(F.array_join(F.transform(F.sequence(F.lit(3), count + 2), lambda i: _pick_word(F.lit(SYLLABLES[script]), noise, i)), ""))
        of_gender = lambda values: F.when(kind == "female_given", values["female_given", script]).otherwise(values["male_given", script])
        second = F.when(attempt > 0, F.concat(F.lit("-"), made(attempt + 1), of_gender(GIVEN_ENDINGS))).otherwise("")
        return F.when(kind == "surname", made(attempt + 4)).otherwise(F.concat(_pick_word(of_gender(GIVEN), noise, F.lit(1)), second))

    return F.when(name.rlike(r"\p{IsCyrillic}"), of_script("cyrillic")).otherwise(of_script("latin"))


def _body(kind: Column, mention: Column) -> Column:
    start, end = F.length(_edge(kind, mention, LABELS)), F.length(_edge(kind, mention, ENDINGS))
    return F.substr(mention, start + 1, F.length(mention) - start - end)


def _entity(kind: Column, mention: Column) -> Column:
    """What mentions of one entity have in common, whatever their punctuation, case or country code."""
    numbered = F.regexp_replace(mention, r"\D", "")
    return F.when(kind == "phone", F.right(numbered, F.lit(10))).when(kind == "card", numbered).when(kind.isin("secret", "access_key"), _body(kind, mention)).otherwise(F.lower(mention))


def name_surrogate(kind: Column, name: Column, key: str, attempt: Column) -> Column:
    """The replacement of a given name or surname."""
    return _let(_noise(key, kind, _entity(kind, name), attempt), lambda noise: _name(kind, name, noise, attempt))


def surrogate(kind: Column, mention: Column, key: str, attempt: Column) -> Column:
    """The replacement of one mention, its label (such as a country code) included."""

    def made(noise: Column, label: Column, body: Column) -> Column:
        address = F.concat_ws(".", *[(_draw(noise, i, 223) + 1).cast("string") for i in map(F.lit, range(4))])
        return (
            F.when(kind == "ip", address)
            .when(kind == "phone", _restyled(body, noise, PHONE_DIGITS, spaced=True))
            .when(kind == "card", _with_check_digit(label, _restyled(body, noise, spaced=True)))
            .when(kind == "secret", _longer(_secret(body, noise), noise, attempt))
            .when(kind == "email", _longer(_restyled(body, noise), noise, attempt))
            .otherwise(_restyled(body, noise))
        )

    noise = _noise(key, kind, _entity(kind, mention), attempt)
    parts = F.struct(noise.alias("noise"), _edge(kind, mention, LABELS).alias("label"), _body(kind, mention).alias("body"))
    return F.concat(_let(parts, lambda p: F.concat(p["label"], made(p["noise"], p["label"], p["body"]))), _edge(kind, mention, ENDINGS))


def _second_tries(mentions: DataFrame, key: str) -> DataFrame:
    """Entities that need another surrogate than their first, with the number of the try that is free.

    ``mentions`` has the columns ``kind`` and ``mention``.  No surrogate is a real entity of its kind,
    but for given names: there are few common ones, and the surname tells people apart.
    """
    entities = mentions.withColumn("entity", _entity(F.col("kind"), F.col("mention"))).groupBy("kind", "entity").agg(F.min("mention").alias("mention"))
    state = kept(entities.withColumn("attempt", F.lit(0)), "surrogates")
    while True:
        entity = F.col("kind"), F.col("mention"), key, F.col("attempt")
        made = state.withColumn("made", F.when(F.col("kind").isin(*NAMES), name_surrogate(*entity)).otherwise(surrogate(*entity)))
        made = kept(made.withColumn("made", _entity(F.col("kind"), F.col("made"))), "surrogates")
        first = made.groupBy("kind", "made").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count("*").alias("n")).where("n > 1")
        shared = made.join(first, ["kind", "made"]).where("entity <> owner.entity").select("kind", "entity")
        barred = state.where(~F.col("kind").isin("female_given", "male_given")).select("kind", F.col("entity").alias("made"))
        real = made.join(barred, ["kind", "made"], "left_semi").select("kind", "entity")
        again = kept(shared.union(real).distinct().withColumn("again", F.lit(1)), "surrogates")
        if again.isEmpty():
            return state.where("attempt > 0").select("kind", "entity", "attempt")
        state = kept(state.join(again, ["kind", "entity"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again"), "surrogates")


def _tries_by_row(mentions: DataFrame, retried: DataFrame) -> DataFrame:
    """Per id, a map from each of its entities that had a second try to the number of that try.

    Retried entities are copied ``SALTS`` times, so that one in very many documents is spread over tasks.
    """
    named = mentions.select("id", _named(F.col("kind"), F.col("mention")).alias("name")).distinct().withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS)))
    copies = retried.select(F.concat_ws("\u0001", "kind", "entity").alias("name"), "attempt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return named.join(copies, ["name", "salt"]).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("name", "attempt"))).alias("tries"))


def _named(kind: Column, mention: Column) -> Column:
    return F.concat_ws("\u0001", kind, _entity(kind, mention))


def _names_in(text: Column) -> dict[str, Column]:
    """The different given names and surnames that stand after a title, in arrays by kind."""
    titled = F.when(text.rlike(TITLE), F.array_distinct(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0))))
    names = lambda mentions: F.transform(mentions, lambda m: F.split(F.regexp_replace(m, "^" + TITLE, ""), " "))
    given = lambda title: F.transform(F.filter(names(F.filter(titled, lambda m: m.rlike(rf"^{title}\.? "))), lambda n: F.size(n) == 2), lambda n: n[0])
    found = {"female_given": given(FEMALE), "male_given": given(MALE), "surname": F.transform(names(titled), lambda n: F.element_at(n, -1))}
    return {kind: F.coalesce(F.array_distinct(words), F.array().cast("array<string>")) for kind, words in found.items()}


def _replaced(text: Column, pattern: str, mentions: Column, new, between=lambda piece: piece) -> Column:
    """``text`` with ``new(mention)`` for each match of ``pattern`` and ``between(piece)`` for what lies between."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.transform(mentions, new), lambda piece, made: F.array(between(piece), F.coalesce(made, F.lit(""))))
    return F.array_join(F.flatten(pieces), "")


def replace_personal_data(docs: DataFrame, key: str = KEY, id_column: str = "doc_id") -> DataFrame:
    """Return the id, the whole ``text`` with surrogates, and ``n_replaced``, the number of places replaced.

    A null text stays null and a text without personal data stays as it is.  Rows may share an id or
    a text.  A word that a document uses both as a given name and as a surname counts as the former.
    """
    docs = docs.select(F.col(id_column).alias("id"), "text")
    matches = F.when(F.col("text").rlike(SUSPECT), F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    found = docs.withColumns({"mentions": F.coalesce(matches, F.array().cast("array<string>")), **_names_in(F.col("text"))})
    of_kind = lambda words, kind: F.transform(words, lambda m: F.struct(kind(m).alias("kind"), m.alias("mention")))
    every = F.concat(of_kind("mentions", _kind), *[of_kind(name, lambda m, name=name: F.lit(name)) for name in NAMES])
    mentions = kept(found.where((F.size("mentions") > 0) | (F.size("surname") > 0)).select("id", F.inline(every)), "surrogates")
    retried = kept(_second_tries(mentions.select("kind", "mention").distinct(), key), "surrogates")
    attempt = lambda kind, mention: F.lit(0)
    if not retried.isEmpty():
        found = found.join(_tries_by_row(mentions, retried), "id", "left")
        attempt = lambda kind, mention: F.coalesce(F.element_at(F.col("tries"), _named(kind, mention)), F.lit(0))
    made = lambda m: _let(_kind(m), lambda kind: surrogate(kind, m, key, attempt(kind, m)))
    role = lambda word: F.coalesce(*[F.when(F.array_contains(kind, word), kind) for kind in NAMES])
    named = lambda word: _let(role(word), lambda kind: F.when(kind.isNull(), word).otherwise(name_surrogate(kind, word, key, attempt(kind, word))))
    lone_names = lambda piece: F.regexp_extract_all(piece, F.lit(LONE_NAME), F.lit(0))
    renamed = lambda piece: F.when(F.size("surname") > 0, _replaced(piece, LONE_NAME, lone_names(piece), named)).otherwise(piece)
    changed = _replaced(F.col("text"), PATTERN, F.col("mentions"), made, renamed)
    text = F.when((F.size("surname") > 0) | (F.size("mentions") > 0), changed).otherwise(F.col("text"))
    names = F.when(F.size("surname") > 0, F.size(F.filter(lone_names(F.col("text")), lambda w: role(w).isNotNull()))).otherwise(0)
    return found.select(F.col("id").alias(id_column), text.alias("text"), (F.size("mentions") + names).alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"))
