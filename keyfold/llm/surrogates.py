"""Personal data replaced by surrogates of the same type and format.

Mail addresses, phone numbers, IPv4 addresses and card numbers are permuted with a secret key: each letter
or digit moves within its own alphabet by an amount that a keyed hash of the other half gives, twice for
each half. Such a permutation keeps the format, gives the same surrogate for the same value everywhere, and
never the same for two values. Words of names are permuted too, vowels among vowels and consonants among
consonants, and get an ending for their gender. So a name has one surrogate in all documents, and different names
have different ones. Everything runs as SQL functions within the document's row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.places import sums_before, worked_out

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Without a country code: an area code in brackets or with a leading zero, or three groups as in 555-123-4567.
NATIONAL = (r"(?<![\w(+./-])(?:\(\d{2,5}\) ?\d{3,4}(?:[ -]?\d{2,4}){0,2}|0\d{2,4}[ /-]\d{3,4}(?:[ -]?\d{2,4}){0,2}"
            r"|\d{3}[-.]\d{3}[-.]\d{4})(?![-./]?\d)")
TITLE = (r"(?:Mrs?|Ms|Miss|Mister|Dr|Doctor|Doktor|Prof|Professor|Sir|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Señora?|Señorita|Don|Doña"
         r"|господин|госпожа|доктор)\.? ")
#: What people write right before a full name.
CUE = (r"(?:[Nn]ame is|[Nn]ame:|[Aa]uthor:|[Ss]igned,?|[Rr]egards,|[Ss]incerely,|heiße|Grüßen,?|m'appelle|Cordialement,|me llamo|Atentamente,"
       r"|меня зовут|уважением,)\s")
WOMEN = ("Alice|Amanda|Amy|Ana|Angela|Anna|Anne|Barbara|Birgit|Camille|Carmen|Carol|Charlotte|Christine|Claire|Claudia|Deborah|Diana|Elena|Elisabeth"
         "|Elizabeth|Emily|Emma|Eva|Helen|Isabel|Jane|Jennifer|Jessica|Julia|Julie|Karen|Katharina|Laura|Linda|Lisa|Lucía|Margaret|Maria|María|Marie|Mary"
         "|Monika|Nancy|Nathalie|Nicole|Olivia|Patricia|Petra|Rachel|Sabine|Sandra|Sarah|Sofia|Sophie|Susan|Susanne|Ursula|Анна|Елена|Ирина|Мария|Наталья|Ольга|Татьяна"
         "|Aisha|Ayşe|Deepika|Fatima|Fatma|Kavita|Khadija|Lakshmi|Mei|Priya|Sakura|Sunita|Xiu|Yan|Yuki|Zeynep")
MEN = ("Alexander|Andreas|Andrew|Anthony|Antonio|Brian|Carlos|Charles|Christian|Christopher|Daniel|David|Edward|Eric|Francisco|Frank|François|George|Hans"
       "|Henry|Jacques|James|Javier|Jean|John|José|Joseph|Juan|Jürgen|Kevin|Klaus|Luis|Manuel|Martin|Matthew|Michael|Michel|Miguel|Nicolas|Paul|Pedro|Peter"
       "|Philippe|Pierre|Richard|Robert|Ronald|Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang|Александр|Алексей|Андрей|Дмитрий|Иван|Михаил|Сергей"
       "|Ahmed|Ali|Amit|Arjun|Hassan|Hiroshi|Ibrahim|Jun|Li|Mehmet|Mohamed|Mohammed|Mustafa|Omar|Rahul|Raj|Rajesh|Sanjay|Takashi|Wei")
WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)*+"
NAME = rf"(?=\p{{Lu}})(?:(?<=\b{TITLE}){WORD}(?: {WORD})?|(?<={CUE}){WORD} {WORD}|(?<!\p{{L}})(?:{WOMEN}|{MEN}) {WORD})"
ENTITY = "|".join((MAIL, IP, PHONE, CARD, NATIONAL, NAME))
#: Most characters can't begin a title or a given name, so the long lists are only tried at those that can.
HINT = rf"[0-9@]|(?=[\p{{Lu}}гд])(?:{TITLE}|(?:{WOMEN}|{MEN}) \p{{Lu}})|{CUE}"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita|Doña|госпожа)\.? $"

#: Letters and digits move within their own line.
ALPHABETS = [
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŸŒ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
]

#: Vowels, then consonants, of each script.
SOUNDS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûüýÿœąęěőűů", "çñćčďđğłńňřśşšťźżž",
    "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
]
SOUNDS += [line.upper() for line in SOUNDS]
#: Other characters that may stay in a name.
KEPT = "ßςьъЬЪ'’-"
#: Endings of a woman's and a man's given name and of a family name. No ending is the end of another one.
ENDINGS = {"latin": ("a", "on", "er"), "greek": ("α", "ος", "ου"), "cyrillic": ("а", "ий", "ко")}


def _digest(key: Column, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("\x1f", key, *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256)


def _number(digest: Column, at: Column | int = 0) -> Column:
    """Six hexadecimal digits from place `at` of a digest, as a number."""
    return F.conv(F.substring(digest, F.lit(at) % 58 + 1, F.lit(6)), 16, 10).cast("long")


def _moved(half: Column, digest: Column, alphabets: list[str]) -> Column:
    """Every character moved within its alphabet, by what the digest has for its place."""

    def move(char: Column, at: Column) -> Column:
        result = char
        for alphabet in alphabets:
            place = F.position(char, F.lit(alphabet))
            to = (place - 1 + _number(digest, at)) % len(alphabet) + 1
            result = F.when(place > 0, F.substring(F.lit(alphabet), to.cast("int"), F.lit(1))).otherwise(result)
        return result

    return F.array_join(F.transform(F.split(half, ""), move), "")


def _swapped(halves: Column, move) -> Column:
    """One turn of the permutation: half `a` is moved by a digest of `b`, and the two change places."""
    return worked_out(halves, lambda h: F.struct(h.b.alias("a"), move(h).alias("b")))


def permuted(text: Column, key: Column, alphabets: list[str] = ALPHABETS) -> Column:
    """A keyed permutation of all texts with characters of the same `alphabets` in the same places."""
    size = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), size).alias("a"), F.substring(text, size + 1, F.length(text)).alias("b"))
    for turn in ("1", "2", "3", "4"):
        halves = _swapped(halves, lambda h, turn=turn: _moved(h.a, _digest(key, turn, h.b), alphabets))
    return worked_out(halves, lambda h: F.concat(h.a, h.b))


def _luhn(digits: Column) -> Column:
    """The check digit that makes `digits` a valid card number."""
    twice = lambda d, at: F.when(at % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    values = F.transform(F.split(F.reverse(F.regexp_replace(digits, "[^0-9]", "")), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    return (10 - F.aggregate(F.transform(values, twice), F.lit(0), lambda x, y: x + y) % 10) % 10


def _ip(text: Column, key: Column) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda part: part.cast("int"))
    halves = F.struct((parts[0] * 256 + parts[1]).cast("long").alias("a"), (parts[2] * 256 + parts[3]).cast("long").alias("b"))
    for turn in ("1", "2", "3", "4"):
        halves = _swapped(halves, lambda h, turn=turn: (h.a + _number(_digest(key, "ip", turn, h.b.cast("string")))) % 65536)
    octets = lambda h: F.concat_ws(".", F.floor(h.a / 256), h.a % 256, F.floor(h.b / 256), h.b % 256)
    return worked_out(halves, octets)


def _name_parts(name: Column, before: Column) -> Column:
    """The words of a name, each with the ending of its stand-in."""
    female = before.rlike(FEMALE) | name.rlike(f"^(?:{WOMEN}) ") | name.rlike("^[^ ]+[aая] ") & ~name.rlike(f"^(?:{MEN}) ")
    words = F.split(name, " ")

    def ending(word: Column, at: Column) -> Column:
        of = lambda script: F.when(at == F.size(words) - 1, ENDINGS[script][2]).when(female, ENDINGS[script][0]).otherwise(ENDINGS[script][1])
        return F.when(word.rlike(r"\p{IsCyrillic}"), of("cyrillic")).when(word.rlike(r"\p{IsGreek}"), of("greek")).otherwise(of("latin"))

    return F.transform(words, lambda word, at: F.struct(word.alias("word"), ending(word, at).alias("ending")))


def stand_in(word: Column, ending: Column, key: Column) -> Column:
    """The word that stands for a word of a name; one with letters beyond `SOUNDS` gets sixteen from its hash."""
    letters = F.initcap(F.translate(F.left(_digest(key, "name", word), F.lit(16)), "0123456789", "ghijklmnop"))
    known = word.rlike(f"^[{''.join(SOUNDS)}{KEPT}]+$")
    return F.concat(F.when(known, permuted(word, F.concat(key, F.lit("\x1fname")), SOUNDS)).otherwise(letters), ending)


def _names(parts: Column, key: str) -> Column:
    """A stand-in for each distinct name word of a document, with a second key if one is a word that it stands beside."""

    def named(parts: Column, key: str) -> Column:
        return F.transform(parts, lambda p: F.struct(p.word.alias("word"), stand_in(p.word, p.ending, F.lit(key)).alias("stand_in")))

    def checked(parts: Column) -> Column:
        clash = lambda names: F.arrays_overlap(names.stand_in, names.word)
        return worked_out(named(parts, key), lambda names: F.when(clash(names), named(parts, key + "\x1f2")).otherwise(names))

    return worked_out(F.array_distinct(parts), checked)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with surrogates in `text`, and `entities`: an array of `type`, `start` and `surrogate`.

    Types are `mail`, `ip`, `phone`, `card` and `name`: one or two capitalized words after a title such as `Mrs`,
    two after words such as `my name is`, a common given name with the word after it, and every other mention of
    these words. `start` counts characters of the new text from 0. Mail surrogates end in `.example`, phone numbers
    keep their country code or leading zero, card numbers their checksum. The same `key` gives the same surrogates
    in any run and document. Only if a surrogate happens to be another value that the document already holds, its
    values are permuted with a second key. Characters of other scripts stay as they are in mail addresses. A null
    text has null `entities`; repeated rows stay and get the same text; an existing column `entities` is replaced.
    """
    docs = docs.drop("entities", "_pieces", "_found", "_new", "_names")
    columns, hint, none = docs.columns, F.col("text").rlike(HINT), F.expr("cast(array() as array<string>)")
    docs = docs.withColumns({
        "_pieces": F.when(hint, F.split("text", ENTITY)).otherwise(F.array("text")),
        "_found": F.when(hint, F.regexp_extract_all("text", F.lit(ENTITY), 0)).when(~hint, none),
    })

    def kind(value: Column) -> Column:
        return (F.when(value.contains("@"), "mail").when(value.rlike(r"^[+(]"), "phone").when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
                .when(value.rlike(r"^(?:\D*\d){13}"), "card").when(value.rlike(r"^\d"), "phone").otherwise("name"))

    def surrogates(key: Column) -> Column:
        def surrogate(value: Column, at: Column) -> Column:
            type_, parts = kind(value), _name_parts(value, F.get("_pieces", at))
            name = lambda p: F.filter("_names", lambda n: n.word == p.word)[0]["stand_in"]
            # a phone number keeps its country code; a card number gets its last digit from the others
            code = F.when(type_ == "phone", F.regexp_extract(value, r"^(?:\+\d+|\(?0)", 0)).otherwise("")
            size = F.length(value) - F.length(code) - F.when(type_ == "card", 1).otherwise(0)
            body = F.substring(value, F.length(code) + 1, size)
            check = lambda new: ((F.right(value, F.lit(1)).try_cast("int") - _luhn(body) + _luhn(new) + 10) % 10).cast("string")
            end = lambda new: F.when(type_ == "mail", ".example").when(type_ == "card", check(new)).otherwise("")
            moved = worked_out(permuted(body, key), lambda new: F.concat(code, new, end(new)))
            return F.when(type_ == "ip", _ip(value, key)).when(type_ == "name", F.array_join(F.transform(parts, name), " ")).otherwise(moved)

        return F.transform("_found", surrogate)

    names = F.transform("_found", lambda v, at: F.when(kind(v) == "name", _name_parts(v, F.get("_pieces", at))))
    docs = docs.withColumn("_names", _names(F.flatten(F.filter(names, lambda p: p.isNotNull())), key))
    # with the names known, the text is cut again at every mention of one of their words
    mention = F.concat(F.lit(f"{ENTITY}|(?<!\\p{{L}})(?:"), F.array_join("_names.word", "|"), F.lit(r")(?!\p{L})"))
    named = F.size("_names") > 0
    docs = docs.withColumns({
        "_pieces": F.when(named, F.split("text", mention)).otherwise(F.col("_pieces")),
        "_found": F.when(named, F.regexp_extract_all("text", mention, 0)).otherwise(F.col("_found")),
    })
    keys = F.array(F.lit(key), F.lit(key + "\x1f2"))
    retry = lambda new, key: F.when(F.arrays_overlap(new, "_found"), surrogates(key)).otherwise(new)
    docs = docs.withColumn("_new", F.aggregate(keys, F.col("_found"), retry))
    entity = lambda new, at: F.struct(kind(F.get("_found", at)).alias("type"), new.alias("surrogate"))
    sizes = F.zip_with("_pieces", "_new", lambda piece, new: F.length(piece) + F.coalesce(F.length(new), F.lit(0)))
    starts = F.zip_with(F.slice("_pieces", F.lit(1), F.size("_new")), sums_before(sizes), lambda piece, before: before + F.length(piece))
    placed = lambda e, start: F.struct(e.type.alias("type"), start.alias("start"), e.surrogate.alias("surrogate"))
    entities = F.zip_with(F.transform("_new", entity), F.slice(starts, F.lit(1), F.size("_new")), placed)
    text = F.array_join(F.zip_with("_pieces", "_new", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    return docs.withColumns({"entities": entities, "text": text}).select(*columns, "entities")
