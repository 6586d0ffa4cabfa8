"""Replace personal data in text by keyed surrogates of the same kind.

A surrogate looks like what it replaces: digits stay digits, letters keep
their case, an address keeps four valid numbers, a bank account its country,
valid check digits stay valid, and a person keeps title, script and the last
vowel that tells gender.  Once a person is found, each of their names is
replaced wherever it stands in the text.  A surrogate depends on the key
and the value alone and can be undone with the key: the same value gets the
same surrogate in every text, however it is written, and different values
stay different however many there are.  Everything here is a column
expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _letters(first: str, last: str) -> str:
    """The small letters from ``first`` to ``last`` that have one capital each."""
    every = map(chr, range(ord(first), ord(last) + 1))
    return "".join(c for c in every if c.islower() and len(c.upper()) == 1 and c.upper().lower() == c)


# A character's surrogate comes from the same alphabet.
DIGITS = "0123456789"
LATIN = _letters("a", "z")
OTHERS = [_letters("à", "ž"), _letters("ά", "ώ"), _letters("ѐ", "ґ"), _letters("ա", "ֆ")]
TEXT = [DIGITS, LATIN, _letters("а", "я"), *OTHERS]
HEX = [DIGITS, "abcdef"]
NAME = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь", *OTHERS]
# At the end of a name a, а and я stay, and no other letter becomes one of them.
NAME_END = ["eiou", NAME[1], "еиоуыэю", *NAME[3:]]

# Titles that introduce a person.
TITLES = (
    "Mrs|Mr|Ms|Miss|Mx|Dr|Doctor|Prof|Professor|Sir|Lady|Lord|Dame|Rev|Reverend|Judge|Senator|Captain|Capt|Sgt|Lt|"
    "Herrn|Herr|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señorita|Señora|Señor|Srta|Sra|Sr|Doña|"
    "Signora|Signor|Sig|Pani|MR|MRS|MISS|DR|PROF|HERR|FRAU|Г-жа|Г-н|Госпожа|Господин|Доктор|Профессор"
)
# Given names that introduce a person without a title; none is also a common word or place.
GIVEN_NAMES = (
    "Adam Adrian Agnieszka Ahmed Alan Albert Alejandro Alessandro Alex Alexander Alexandra Alice Alicia Amanda Amy Ana "
    "Andrea Andreas Andrew Angela Anita Ann Anna Anne Anthony Antoine Antonio Barbara Beatrice Ben Benjamin Bernard Brian "
    "Carl Carla Carlos Carmen Carol Caroline Catherine Chris Christian Christine Christopher Claire Claudia Colin Cristina "
    "Daniel Daniela David Deborah Dennis Diana Diego Dmitry Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Erik "
    "Eva Evelyn Fatima Felix Fernando Francesca Francesco Francisco Franz François Frank Fred Gabriel Gary George Georg "
    "Gerald Giovanni Giulia Giuseppe Greg Gregory Hannah Hans Harry Heather Heinz Helen Helga Helmut Henri Henry Hugo Ian "
    "Igor Ingrid Irina Isabel Isabelle Ivan Jacob Jacques James Jan Jane Janet Javier Jean Jennifer Jessica Joan Joanna "
    "Joe Johann Johannes John Jonathan José Joseph Josh Joshua Juan Judith Julia Julie Jürgen Karen Karl Katarzyna Kate "
    "Katherine Kathleen Kevin Klaus Krzysztof Larry Laura Lena Linda Lisa Louis Louise Lucas Lucia Luis Lukas Margaret "
    "Maria María Marie Mario Mark Markus Marta Martin Mary Matthew Matthias Michael Michel Michelle Miguel Mike Mohammed "
    "Monica Monika Nancy Natalia Natalie Nicholas Nicolas Nicole Nikolai Nina Olga Oliver Olivia Pablo Patricia Patrick "
    "Paul Paula Pedro Peter Petra Philip Philippe Pierre Piotr Rachel Rebecca Richard Robert Roberto Roger Ronald Ruth "
    "Ryan Samuel Sandra Sara Sarah Sergei Sergey Sergio Sharon Simon Sofia Sophie Stefan Stephanie Stephen Steve Steven "
    "Susan Susanne Svetlana Tatiana Teresa Thomas Timothy Tom Tomasz Tony Ursula Vladimir Walter William Wolfgang Yusuf "
    "Александр Алексей Анастасия Андрей Анна Антон Борис Виктор Владимир Галина Дарья Дмитрий Евгений Екатерина Елена "
    "Иван Игорь Ирина Мария Михаил Наталья Николай Ольга Павел Пётр Сергей Светлана Татьяна Юлия Юрий"
).split()


def _any_of(names: list[str]) -> str:
    """A pattern for one of ``names`` that looks at the first letter once."""
    ends: dict[str, list[str]] = {}
    for name in sorted(names, reverse=True):
        ends.setdefault(name[0], []).append(name[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in ends.items()) + r")(?!\p{L})"


# What counts as personal data or a secret.  Every pattern says itself where it may begin.
TITLE = rf"(?:(?:{TITLES}|M(?=\.))(?:\. ?| ))+"
PARTICLES = "(?:(?:von|van|de|del|della|di|da|dos|du|der|den|la|le|bin|ibn|al|el|ter|zu) ){0,3}"
WORD = rf"(?:\p{{Lu}}\.(?= ?\p{{Lu}})|(?!(?:{TITLES})\b[. ])\p{{Lu}}\p{{L}}*+(?:['’-]\p{{L}}{{2,}}+)*+)"
MORE = rf"(?: {PARTICLES}{WORD})"
PERSON = rf"(?:{TITLE}{PARTICLES}{WORD}{MORE}{{0,3}}|{_any_of(GIVEN_NAMES)}(?:-{WORD})?{MORE}{{1,3}})"
NAMED = rf"(?<=(?:[Nn]ame is|[Nn]ame:|[Nn]amed|[Ss]igned|[Ss]igned by|[Aa]uthor:) ){WORD}{MORE}{{0,3}}"
EMAIL = r"(?:\G|(?<![\p{L}\w.+-]))[\p{L}\w.+-]++@[\w-]++(?:\.[\w-]+)+"
SECRET = (
    r"(?<!\w)(?:[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|gho)[-_]\w{16,})(?!\w)"
    r"|(?<=(?i:token|secret|password|api.?key)\s{0,2}[=:]\s{0,2}[\"']?)[\w-]{8,}"
)
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
ADDRESS = r"(?<!\w|\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# Thirteen digits that begin with 978 or 979 number a book.
CARD = r"(?<!\w|\d\.)(?!97[89](?:[ -]?\d){10}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?!\d)"
NUMBER = r"(?<!\w|\d-)\d{3}-\d{2}-\d{4}(?!\w|-\d)"
PHONE = "|".join((
    r"(?<!\w|\d\.)(?:\+?\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
    r"(?<!\d)\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\d)",
    # North America; Russia; a leading zero elsewhere, unless it begins a date.
    r"(?<!\w|\d[.,-])(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}(?![\w-]|[.,]\d)",
    r"(?<!\w|\d[.,-])8[ -]\d{3}[ -]\d{3}[ -]\d{2}[ -]?\d{2}(?![\w-]|[.,]\d)",
    r"(?<!\w|\d[.,:/-])(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))0\d(?:[ ./-]?\d){7,12}(?![\w-]|[.,:]\d)",
    # Any other format after a word that announces it.
    r"(?<!\w)(?=\d)(?<=(?i:phone|tel|fax|mobile|call|тел)[.:]{0,2} {0,2})\d(?:[ .()/-]{0,2}\d){5,14}(?!\d)",
))
# Only marks begin a match inside a word, so one look settles most characters.
PERSONAL = r"(?:(?<![\p{L}\w])(?=[\p{L}\w])|(?=[+(.-]))(?:" + "|".join(
    (rf"(?<![\p{{L}}\w]){PERSON}", NAMED, EMAIL, SECRET, IBAN, ADDRESS, CARD, NUMBER, PHONE)) + ")"

# A found value that is a person, and a name in it or in the rest of the text.
WHOLE_PERSON = f"^(?:{TITLE})?{PARTICLES}{WORD}{MORE}{{0,3}}$"
ONE_NAME = r"(?<![\p{L}\w])\p{Lu}\p{L}++(?:['’]\p{L}{2,}+)*+(?!\w)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _array(texts: list[str]) -> Column:
    return F.array(*map(F.lit, texts))


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(part.cast("string") for part in parts)), 512)


def _number(digest: Column) -> Column:
    return F.conv(F.substr(digest, F.lit(1), F.lit(7)), 16, 10).cast("int")


def _moved(value: Column, key: str, alphabets: Column, at_end: Column | None = None) -> Column:
    """Letters and digits move within their alphabets; marks, case and other letters stay.

    Every character moves by a keyed number that depends on the characters
    before it.  This can be undone, so different values never become the
    same, and however a value is punctuated, it gets the same characters.
    The first character always changes.  ``at_end`` holds the alphabets for
    the last one.
    """
    def move(c: Column, i: Column) -> Column:
        choices = alphabets if at_end is None else F.when(
            (i > 0) & (i == F.length(value) - 1), at_end).otherwise(alphabets)
        before = F.lower(F.regexp_replace(F.substr(value, F.lit(1), i), r"[^\p{L}\d]", ""))

        def within(alphabet: Column) -> Column:
            number, size = _number(_keyed(key, before)), F.length(alphabet)
            by = F.when(before == "", number % (size - 1) + 1).otherwise(number)
            new = F.substr(alphabet, (F.instr(alphabet, F.lower(c)) - 1 + by) % size + 1, F.lit(1))
            return F.when(c == F.lower(c), new).otherwise(F.upper(new))

        own = F.filter(choices, lambda alphabet: (c != "") & (F.instr(alphabet, F.lower(c)) > 0))
        return F.coalesce(F.get(F.transform(own, within), F.lit(0)), c)

    return F.array_join(F.transform(F.split(value, ""), move), "")


def _address(value: Column, key: str) -> Column:
    """Another valid address; addresses of one network stay in one network."""
    parts = F.split(value, r"\.")

    def move(part: Column, i: Column) -> Column:
        number = _number(_keyed(key, F.array_join(F.slice(parts, F.lit(1), i), ".")))
        by = F.when(i == 0, number % 255 + 1).otherwise(number)
        return ((part.cast("int") + by) % 256).cast("string")

    return F.array_join(F.transform(parts, move), ".")


def _person(value: Column, key: str) -> Column:
    """Other names after the same title; each depends on the name it replaces alone."""
    title = F.regexp_extract(value, f"^{TITLE}", 0)
    return _let(title, lambda title: F.concat(title, F.array_join(F.transform(
        F.split(F.substr(value, F.length(title) + 1), " "),
        lambda word: F.when(word.rlike(r"^\p{Lu}"), _moved(word, key, _array(NAME), _array(NAME_END))).otherwise(word)), " ")))


def _card_digit(number: Column) -> Column:
    """The check digit that belongs to the digits before the last one."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D|\d$", ""), ""))
    weighed = F.transform(digits, lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return (10 - F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10) % 10


def _card(value: Column, key: str) -> Column:
    """Another number whose check digit is off by as much as the value's: not at all, if it is a card."""
    last = F.substr(value, F.length(value)).cast("int")
    return _let(_moved(value, key, _array([DIGITS])), lambda new: F.concat(
        F.substr(new, F.lit(1), F.length(new) - 1),
        ((last - _card_digit(value) + _card_digit(new) + 10) % 10).cast("string")))


def _account_digits(account: Column) -> Column:
    """The two check digits that belong to an account number's country and the rest."""
    letters = F.split(F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(2)), F.lit("00")), "")
    values = F.transform(F.filter(letters, lambda c: c.rlike("[A-Z0-9]")),
                         lambda c: F.instr(F.lit(DIGITS + LATIN.upper()), c) - 1)
    return 98 - F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _account(value: Column, key: str) -> Column:
    """Another account in the same country; check digits are off by as much as the value's."""
    start = F.substr(value, F.lit(1), F.lit(4))
    checked = F.substr(value, F.lit(3), F.lit(2)).cast("int")
    return _let(F.concat(start, _moved(F.substr(value, F.lit(5)), key, _array([DIGITS, LATIN]))), lambda new: F.concat(
        F.substr(value, F.lit(1), F.lit(2)),
        F.lpad(((checked - _account_digits(value) + _account_digits(new) + 100) % 100).cast("string"), 2, "0"),
        F.substr(new, F.lit(5))))


def surrogate(value: Column, key: str) -> Column:
    """The replacement for one piece of personal data."""
    # The end of a mail address, a country code and a leading zero say what the value is.
    kept_end = F.regexp_extract(value, r"@.*(\.\w+)$", 1)
    start = r"^(?:\+\d{1,3}(?=[ .(-])|0(?=[\d ./()-]+$))"
    kept_start = F.regexp_extract(value, start, 0)
    middle = F.regexp_replace(value, start + r"|(?<=@.{1,250})\.\w+$", "")
    alphabets = F.when(value.rlike("^[0-9a-fA-F]{32,}$"), _array(HEX)).otherwise(_array(TEXT))
    return (
        F.when(value.rlike(WHOLE_PERSON), _person(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{IBAN})$"), _account(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .otherwise(F.concat(kept_start, _let(middle, lambda part: _moved(part, key, alphabets)), kept_end))
    )


def _names_again(found: Column, rest: Column) -> Column:
    """A pattern for the names of found people that stand in ``rest`` too; missing if there are none."""
    people = F.transform(F.filter(found, lambda value: value.rlike(WHOLE_PERSON)),
                         lambda value: F.regexp_replace(value, f"^{TITLE}", ""))
    names = F.regexp_extract_all(F.array_join(people, " "), F.lit(ONE_NAME), F.lit(0))
    forms = F.concat(names, F.transform(names, F.upper), F.transform(names, lambda name: F.initcap(F.lower(name))))
    again = F.array_intersect(F.regexp_extract_all(rest, F.lit(ONE_NAME), F.lit(0)), forms)
    return F.when(F.size(names) > 0, _let(again, lambda again: F.when(F.size(again) > 0, F.concat(
        F.lit(r"(?<![\p{L}\w])(?:"), F.array_join(again, "|"), F.lit(r")(?![\p{L}\w])")))))


def _put(parts: Column, found: Column, new: Callable[[Column], Column]) -> Column:
    """The parts of a text with the surrogates of what was found between them."""
    return F.array_join(F.zip_with(parts, F.transform(found, new), lambda part, new: F.concat(
        part, F.coalesce(new, F.lit("")))), "")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and the number of them in ``n_replaced``.

    All other columns stay; n_chars is brought up to date where it exists.
    A missing text stays missing, and repeated rows stay repeated.  Keep
    ``key`` secret: who has it can turn surrogates back into the values.
    """
    own = "_personal"
    while own in documents.columns:
        own += "_"
    text, found, parts, again = F.col("text"), F.col(f"{own}.found"), F.col(f"{own}.parts"), F.col(f"{own}.again")

    def without_names(part: Column) -> Column:
        names = F.regexp_extract_all(part, again, F.lit(0))
        return F.when(part.rlike(r"\p{Lu}"), _put(
            F.split(part, again, -1), names, lambda name: _person(name, key))).otherwise(part)

    replaced = (
        documents.withColumn(own, F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
        .withColumn(own, F.when(F.size(own) > 0, F.struct(
            F.col(own).alias("found"), F.split("text", PERSONAL, -1).alias("parts"))))
        .withColumn(own, F.col(own).withField("again", _names_again(found, F.array_join(parts, "\n"))))
        .withColumn("text", F.when(found.isNull(), text).otherwise(_put(
            F.when(again.isNull(), parts).otherwise(F.transform(parts, without_names)),
            found, lambda value: surrogate(value, key))))
        .withColumn("n_replaced", F.coalesce(F.size(found), F.lit(0)) + F.coalesce(
            F.regexp_count(F.array_join(parts, "\n"), again), F.lit(0)))
        .drop(own)
    )
    if "n_chars" in documents.columns:
        kind = dict(documents.dtypes)["n_chars"]
        replaced = replaced.withColumn("n_chars", F.when(
            F.col("n_replaced") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return replaced
