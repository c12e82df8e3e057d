"""Personal data and secrets replaced by surrogates of the same kind.

An entity keeps its kind and format: the same separators, the same number of digits, capitals where there were
capitals, names of the same gender in the same script.  One value has one surrogate wherever it occurs, and two
values never share one, so who is who can still be followed.  Surrogates follow from a key; without it they
cannot be led back.  All of this is done by Spark's own functions.

Names are found after titles and introductions ("my name is") and where a common given name stands before a
surname; each of their words is then replaced wherever it recurs in the same text.  Not found are names that a text
never gives in one of these ways (a lone first name or surname, or a rare given name without a title), names in
lower case or in scripts without capitals, declined forms of a name other than with s, names after more than
five titles or initials in a row, telephone numbers without separators, leading 0, + or a word for telephone, and postal addresses.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse.llm.given_names import FEMALE, MALE
from dealerpulse.llm.storage import materialise

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What mail addresses are made of before the @: scripts written without spaces would join it with the words before it.
UNSPACED = r"฀-๿぀-ヿ㐀-鿿"
MAILBOX = rf"[\w.%+\-[\p{{L}}\p{{M}}&&[^{UNSPACED}]]]"
#: Ways to write a telephone number: international, with an area code in brackets, North American, with a leading 0
#: and 9 to 12 digits that are no date, in pairs, and any number after a word for telephone.
PHONES = (
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}",
    r"(?:\d[ -]?)?\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}",
    r"(?:1[ .-])?\d{3}([ .-])\d{3}[ .-]\d{4}",
    r"(?=0(?:[ ./-]?\d){8,11}(?![ ./-]?\d))(?!\d\d?([./-])\d\d?[./-]\d{4})0\d{1,5}(?:[ ./-]?\d{2,8}){1,5}",
    r"[6-9]\d{2}(?: \d{2}){3}",
    r"(?<=(?i:phone|tel|fax|mobile|call|telefon|handy|mobil|téléphone|teléfono|móvil|тел|телефон)[.:]{0,2} {0,2})\d{2,5}(?:[ ./-]?\d{2,5}){1,5}",
)
#: Kinds of entities other than names, the first that matches counting: what is found in a text.  Groups of characters
#: repeat a bounded number of times here and below (a host name has at most 127 labels): Java's matcher takes stack for
#: each repeat of a group, though not for single characters.
KINDS = {
    "email": rf"(?:(?<!{MAILBOX}){MAILBOX}++|[{UNSPACED}]++)@(?:[\p{{L}}\p{{M}}\d-]{{1,63}}\.){{1,126}}(?:[A-Za-z]{{2,63}}|\p{{L}}{{2,63}})",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?:(?=[A-Fa-f]*\d)[A-Fa-f0-9]{32,}|(?:AKIA|ghp_|sk-|xox[bp]-)[\w-]{16,})(?!\w)",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
    "phone": rf"(?=[+(\d])(?<![\w+]|\d[.,/-])(?:{'|'.join(PHONES)})(?!\w)",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "id_number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
#: All kinds but mail addresses start with an ASCII letter, a digit, + or (, and none inside a word.
WITHOUT_MAIL = rf"(?=[+(\dA-Za-z])(?<!\w)(?:{'|'.join(f'(?:{pattern})' for kind, pattern in KINDS.items() if kind != 'email')})"
ENTITY = rf"(?:{KINDS['email']})|{WITHOUT_MAIL}"

FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Mme\.?|Mlle\.?|Madame|Mademoiselle|Sra\.?|Srta\.?|Señora|Señorita|Doña|г-жа|Г-жа|[Гг]оспожа"
MALE_TITLES = r"Mr\.?|Herrn?|M\.|Monsieur|Sr\.?|Señor|Don|г-н|Г-н|[Гг]осподин"
OTHER_TITLES = r"Dr\.?|Dra\.?|Prof\.?|Professor|Professorin|Doctor|Doctora|Docteur"
FEMALE_TITLES, MALE_TITLES, OTHER_TITLES = (f"{titles}|{titles.upper()}" for titles in (FEMALE_TITLES, MALE_TITLES, OTHER_TITLES))
TITLES = rf"(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}) ){{1,5}}"
#: A name's capitalised word, without an 's after it.
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]*+){0,5}|(?:['’-]\p{Lu}[\p{L}\p{M}]*+){1,5})"
BETWEEN = r"(?:\p{Lu}\. ?|(?:van|von|vom|zu|der|den|de|del|della|di|da|du|la|le|el|al|bin|ibn|y) ){0,5}"
INTRODUCTIONS = "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"


def _given_names() -> str:
    """A pattern for all given names as they are written, parted by first letter so that few are tried at a place."""
    by_letter = defaultdict(list)
    for name in sorted(FEMALE | MALE):
        by_letter[name[0].upper()].append(name[1:])
    return "|".join(f"{letter}(?:{'|'.join(rest)}|{'|'.join(rest).upper()})" for letter, rest in by_letter.items())


#: Names after a title or an introduction, and given names, also hyphenated ones, with a surname.  What comes first
#: rules out most places of a text at once.
NAMES = (rf"(?=[\p{{Lu}}гmijм])(?<![\p{{L}}\p{{M}}\d])(?:(?=[\p{{Lu}}г][\p{{L}}\p{{M}}-]*+\.? (?:\p{{Lu}}|\p{{Ll}}{{1,3}} ))"
         rf"(?:{TITLES}{BETWEEN}{NAME_WORD}(?: {BETWEEN}{NAME_WORD}){{0,2}}|(?:{_given_names()})(?:-{NAME_WORD})? {BETWEEN}{NAME_WORD}(?: {BETWEEN}{NAME_WORD})?)"
         rf"|(?:{INTRODUCTIONS}) {BETWEEN}{NAME_WORD}(?: {BETWEEN}{NAME_WORD}){{0,2}})")
#: What an international number starts with: + and the code of a country or region, of one digit, three or two.
COUNTRY_CODE = r"^\+(?:1|7|(?:2[1-689]|3[578]|42|5[09]|6[789]|8[0578]|9[679])\d|\d\d)"
#: What names are made of: two syllables and an ending by gender, and the Cyrillic letters for the same sounds.
SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
ENDINGS = {"female": ["na", "ra", "la", "ta", "da", "ma"], "male": ["n", "r", "l", "t", "d", "m"]}
LATIN, CYRILLIC = "abdefgiklmnoprstuvz", "абдефгиклмнопрстувз"


def _kind(value: Column) -> Column:
    """The kind of a value that is no name; only telephone numbers can depend on what stands before them."""
    found = F.lit("phone")
    for kind, pattern in reversed(KINDS.items()):
        found = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def _number(digest: Column, at: Column | int, below: int) -> Column:
    """A number below ``below`` from four digits of a hexadecimal digest, which is read in a circle."""
    start = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(15)) * 4 + 1
    return F.pmod(F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int"), F.lit(below))


def _same_format(value: Column, digest: Column) -> Column:
    """Another character of the same class for every letter and digit; a leading digit stays one that can lead."""
    def changed(char: Column, i: Column) -> Column:
        pick = lambda letters: F.substring(F.lit(letters), _number(digest, i + F.floor(i / 15).cast("int") * 7, len(letters)) + 1, F.lit(1))
        return (F.when(char.rlike("[1-9]"), pick("123456789")).when(char == "0", pick("0123456789"))
                .when(char.rlike("[a-f]"), pick("abcdef")).when(char.rlike("[A-F]"), pick("ABCDEF"))
                .when(char.rlike("[g-z]"), pick("ghijklmnopqrstuvwxyz")).when(char.rlike("[G-Z]"), pick("GHIJKLMNOPQRSTUVWXYZ"))
                .when(char.rlike(r"[\p{IsCyrillic}&&\p{Lu}]"), pick(CYRILLIC.upper())).when(char.rlike(r"\p{IsCyrillic}"), pick(CYRILLIC))
                .when(char.rlike(r"\p{Lu}"), pick("GHIJKLMNOPQRSTUVWXYZ")).when(char.rlike(r"\p{L}"), pick("ghijklmnopqrstuvwxyz")).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), changed), "")


def _card(value: Column, digest: Column) -> Column:
    """Another card number of the same issuer: its first two digits stay, and its last one is a valid check digit."""
    made = F.concat(F.substring(value, 1, 2), _same_format(F.substring(value, F.lit(3), F.length(value)), digest))
    digits = F.reverse(F.split(F.regexp_replace(made, "[^0-9]", ""), ""))
    twice = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    parts = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, twice(d.cast("int"))).otherwise(d.cast("int")))
    check = F.pmod(-F.aggregate(parts, F.lit(0), lambda total, d: total + d), F.lit(10))
    return F.concat(F.substring(made, F.lit(1), F.length(made) - 1), check.cast("string"))


def _name(kind: Column, digest: Column, value: Column, attempt: int) -> Column:
    """A made-up name of the same gender and script in lower case, longer after every third attempt."""
    pick = lambda options, at: F.element_at(F.lit(options), _number(digest, at, len(options)) + 1)
    more = [pick(SYLLABLES, 4 + i) for i in range(attempt // 3)]
    ending = F.when(kind == "surname", pick(["son", "ler", "man", "ner", "vik", "rod"], 3)).when(kind == "female", pick(ENDINGS["female"], 3)).otherwise(pick(ENDINGS["male"], 3))
    made = F.concat(pick(SYLLABLES, 0), pick(SYLLABLES, 1), *more, F.when(kind == "surname", pick(SYLLABLES, 2)).otherwise(""), ending)
    return F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(made, LATIN, CYRILLIC)).otherwise(made)


def name_words(text: Column) -> Column:
    """The words of all names found in a text: (word, kind), the kind being surname, or the gender of a given name."""
    def words(found: Column) -> Column:
        title = F.regexp_extract(found, f"^{TITLES}", 0)
        own = F.regexp_extract_all(F.regexp_replace(found, f"^(?:{TITLES}|(?:{INTRODUCTIONS}) )", ""), F.lit(NAME_WORD), F.lit(0))
        first = F.lower(F.regexp_extract(F.get(own, F.lit(0)), "^[^-]*", 0))
        gender = (F.when(title.rlike(f"^(?:{FEMALE_TITLES}) "), "female").when(title.rlike(f"^(?:{MALE_TITLES}) "), "male")
                  .when(first.isin(*FEMALE), "female").otherwise("male"))
        return F.transform(own, lambda word, i: F.struct(word.alias("word"), F.when((i < F.size(own) - 1) | F.lower(word).isin(*FEMALE, *MALE), gender).otherwise("surname").alias("kind")))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAMES), F.lit(0)), words))


def _pattern(text: Column, names: Column) -> Column:
    """Finds all entities of a text in which ``names`` are the ways to write its names' words."""
    listed = F.concat(F.lit(r"|(?<![\p{L}\p{M}\d])(?:"), F.array_join(names, "|"), F.lit(r")(?=s?(?![\p{L}\p{M}\d]))"))
    return F.concat(F.when(text.contains("@"), ENTITY).otherwise(WITHOUT_MAIL), F.when(F.size(names) > 0, listed).otherwise(""))


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate of a value, another one for every attempt."""
    digest = F.sha2(F.encode(F.concat(F.lit(f"{key}/{attempt}/"), kind, F.lit("/"), value), "utf-8"), 256)
    octets = F.concat_ws(".", *(_number(digest, i, 254) + 1 for i in range(4)))
    host = F.regexp_extract(value, "@(.*)$", 1)
    email = F.concat(_same_format(F.regexp_extract(value, "^([^@]*)@", 1), digest), F.lit("."), F.substring(digest, 1, 6), F.lit("@"),
                     F.when(F.upper(host) == host, "EXAMPLE.ORG").otherwise("example.org"))
    code = F.regexp_extract(value, COUNTRY_CODE, 0)
    phone = F.concat(code, _same_format(F.substring(value, F.length(code) + 1, F.length(value)), digest))
    return F.when(kind == "ip", octets).when(kind == "phone", phone).when(kind == "card", _card(value, digest)).when(kind == "email", email).when(kind.isin("surname", "female", "male"), _name(kind, digest, value, attempt)).otherwise(_same_format(value, digest))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, value), none of which is another value's surrogate or itself a value.

    Values whose surrogate is taken try again with the next attempt, until all have their own.
    """
    open_, done, attempt = entities, None, 0
    while True:
        tried = materialise(open_.select("kind", "value", surrogate(F.col("kind"), F.col("value"), key, attempt).alias("surrogate")), "surrogates")
        first = tried.groupBy("surrogate").agg(F.min("value").alias("value")).join(entities.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        first = first if done is None else first.join(done.select("surrogate"), "surrogate", "left_anti")
        won = materialise(tried.join(first, ["surrogate", "value"]).select("kind", "value", "surrogate"), "surrogates")
        done = won if done is None else done.union(won)
        open_ = tried.join(won, "value", "left_anti")
        if open_.isEmpty():
            return done
        attempt += 1


def has_private(text: Column) -> Column:
    """Whether a text holds any name or other entity."""
    return text.rlike(NAMES) | F.when(text.contains("@"), text.rlike(ENTITY)).otherwise(text.rlike(WITHOUT_MAIL))


def replace_private(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, with every entity in their texts replaced; other text stays as it is.

    Null and empty texts, and texts without entities, are unchanged.  These are never moved or stored: texts are
    searched once for the documents to change, and again for those to pass on.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    private = materialise(documents.where(has_private(text)), "private-documents")
    return documents.where(~has_private(text)).union(_replaced(private, key, text_col))


def _replaced(documents: DataFrame, key: str, text_col: str) -> DataFrame:
    """``replace_private`` for documents that all hold entities."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = documents.select(F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_length"), text.alias("text"), name_words(text).alias("words"))
    written = F.flatten(F.transform("words.word", lambda word: F.array(word, F.upper(word), F.initcap(word))))
    # The longest first, so that no name is taken for the start of another.
    named = named.withColumn("names", F.transform(F.array_sort(F.transform(F.array_distinct(written), lambda w: F.struct((-F.length(w)).alias("n"), w.alias("w")))), lambda x: x["w"]))
    found = named.select("text_hash", "text_length", "words", "names", F.regexp_extract_all("text", _pattern(F.col("text"), F.col("names")), F.lit(0)).alias("values"))
    # Filtered behind a generator, or the texts would be searched once more for the filter.
    found = found.select(F.inline_outer(F.array(F.struct("*")))).where(F.size("values") > 0)
    found = materialise(found.dropDuplicates(["text_hash", "text_length"]), "entities")
    places = (found.select("text_hash", "text_length", "names", F.posexplode("values").alias("at", "written"))
              .select("text_hash", "text_length", "at", "written", F.array_contains("names", F.col("written")).alias("is_name"))
              .withColumn("value", F.when(F.col("is_name"), F.lower("written")).otherwise(F.col("written"))))
    others = places.where(~F.col("is_name")).select("value").distinct().select(_kind(F.col("value")).alias("kind"), "value")
    names = found.select(F.inline("words")).select("kind", F.lower("word").alias("value"))
    entities = materialise(others.union(names).groupBy("value").agg(F.min("kind").alias("kind")).select("kind", "value"), "entity-values")
    given = assign_surrogates(entities, key).select("value", "surrogate")
    cased = (F.when(~F.col("is_name"), F.col("surrogate")).when(F.col("written") == F.upper("written"), F.upper("surrogate")).otherwise(F.initcap("surrogate")))
    swaps = (places.join(given, "value").groupBy("text_hash", "text_length")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", cased.alias("surrogate")))), lambda x: x["surrogate"]).alias("surrogates"))
             .join(found.select("text_hash", "text_length", "names"), ["text_hash", "text_length"]))
    # A stored table can be split where thousands of documents have one text; an aggregate cannot.
    swaps = materialise(swaps.withColumnsRenamed({"names": "names_", "surrogates": "surrogates_"}), "swaps")
    between = F.split(text, _pattern(text, F.col("names_")), -1)
    filled = F.array_join(F.flatten(F.zip_with(between, "surrogates_", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    joined = documents.withColumns({"text_hash_": F.xxhash64(text), "text_length_": F.length(text)}).join(
        swaps, (F.col("text_hash_") == F.col("text_hash")) & (F.col("text_length_") == F.col("text_length")), "left")
    return joined.withColumn(text_col, F.when(F.col("surrogates_").isNull(), F.col(text_col)).otherwise(filled)).select(*documents.columns)
