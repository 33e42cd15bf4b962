"""Replacing personal data in texts by keyed surrogates of the same kind and format.

All steps are DataFrame operations. Entities found in the texts form one table with a
surrogate each; surrogates are drawn from a keyed hash, so an entity gets the same one in
every document, and those that collide are drawn again until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.storage import stored

#: Forms of address, by the gender of the given names that follow them.
TITLES = {
    "female": ("Mrs.", "Ms.", "Miss", "Mrs", "Ms", "Frau", "Mme", "Madame", "Sra.", "Señora", "Г-жа", "Госпожа"),
    "male": ("Mr.", "Mr", "Herr", "Monsieur", "Sr.", "Señor", "Г-н", "Господин"),
    "person": ("Dr.", "Dr", "Prof.", "Professor", "Mx.", "Д-р", "Профессор"),
}
#: What a signature or an introduction has before the name.
CUES = r"(?:[Rr]egards|[Ss]incerely|[Yy]ours truly|[Bb]est wishes|Grüßen|Grüße|Cordialement|Saludos|[Сс] уважением)[,!]?\s+|[Mm]y name is |[Ii]ch heiße |[Jj]e m'appelle |[Mm]e llamo |[Мм]еня зовут "
#: Given names and the syllables that surnames are made of, by script.
GIVEN = {
    ("female", "latin"): ("Ada", "Clara", "Elena", "Greta", "Ines", "Julia", "Laura", "Marta", "Nora", "Olivia", "Paula", "Rosa", "Sara", "Tessa", "Vera", "Zoe"),
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Nils", "Oscar", "Paul", "Simon", "Victor"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел"),
    ("person", "latin"): ("Alex", "Charlie", "Jules", "Kim", "Noa", "Robin", "Sam", "Sascha"),
    ("person", "cyrillic"): ("Саша", "Женя", "Валя", "Шура"),
}
SYLLABLES = {
    "latin": ("ba", "den", "fer", "gol", "ha", "kin", "lor", "man", "ner", "pol", "ris", "sen", "tal", "ven", "wick", "zer"),
    "cyrillic": ("ба", "вен", "гор", "дин", "жа", "зор", "кин", "лов", "мар", "нев", "пол", "рин", "сов", "тал", "фен", "шин"),
}
#: Common given names, by gender; those that are also everyday words are left out.
COMMON_GIVEN = {
    "female": (
        "Alexandra", "Alice", "Amanda", "Amelia", "Amy", "Ana", "Andrea", "Angela", "Anita", "Ann", "Anna", "Anne", "Barbara", "Birgit", "Camille", "Carmen", "Caroline", "Catherine", "Charlotte",
        "Christina", "Claudia", "Deborah", "Diana", "Dorothy", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Hannah", "Heather", "Helen", "Inge", "Isabel", "Jane", "Jennifer", "Jessica", "Julia",
        "Karen", "Katharina", "Kathleen", "Laura", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie", "Martha", "Mary", "Megan", "Melissa", "Michelle", "Monika", "Nancy", "Natalie", "Nicole",
        "Patricia", "Petra", "Rachel", "Rebecca", "Sabine", "Samantha", "Sandra", "Sarah", "Sophie", "Stephanie", "Susan", "Ursula", "Victoria", "Анна", "Елена", "Мария", "Ольга", "Татьяна",
    ),
    "male": (
        "Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Benjamin", "Brian", "Carlos", "Charles", "Christian", "Christopher", "Daniel", "David", "Dennis", "Donald", "Edward", "Eric", "Francisco",
        "Gary", "George", "Gregory", "Hans", "Henry", "Jacob", "James", "Jason", "Javier", "Jean", "Jeffrey", "John", "Jonathan", "Jorge", "Joseph", "Joshua", "Juan", "Jürgen", "Kenneth", "Kevin",
        "Klaus", "Larry", "Luis", "Manuel", "Martin", "Matthew", "Michael", "Michel", "Miguel", "Nicholas", "Pablo", "Patrick", "Paul", "Peter", "Philippe", "Pierre", "Ralph", "Raymond", "Richard",
        "Robert", "Ronald", "Ryan", "Samuel", "Scott", "Stefan", "Stephen", "Steven", "Thomas", "Timothy", "Walter", "William", "Wolfgang", "Алексей", "Дмитрий", "Иван", "Михаил", "Сергей",
    ),
}
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")

#: A part of a name; a possessive 's doesn't belong to it.
PART = r"\p{Lu}(?:[\p{L}-]|'(?!s(?!\p{L})))++"
FULL_NAME = rf"({PART}(?: {PART}){{0,2}})"


def _titles(*groups: str) -> str:
    return "(?:" + "|".join(t.replace(".", r"\.") for group in groups for t in TITLES[group]) + ") "


def _named(gender: str) -> str:
    """Before a name that begins with a common given name."""
    return rf"(?=\p{{Lu}})(?=(?:{'|'.join(COMMON_GIVEN[gender])}) \p{{Lu}}\p{{Ll}})"


#: By gender, how names are introduced: by a title, further ones may follow, or by a common given name.
INTRODUCED = {gender: rf"(?<![\p{{L}}\p{{N}}])(?:(?:{_titles(gender)})(?:{_titles('person')})*+|{_named(gender)}){FULL_NAME}" for gender in COMMON_GIVEN}
INTRODUCED["person"] = rf"(?<![\p{{L}}\p{{N}}])(?:(?:{_titles('person')})++|{CUES})(?!(?:The|Your|Das|Ihr|Ihre) ){FULL_NAME}"
ANY_NAME = "|".join(INTRODUCED.values())
#: What a telephone number without a country or trunk code has before it.
PHONE_CUE = "(?:[Cc]all|[Pp]hone|[Tt]el|[Ff]ax|[Mm]obile|[Tt]elefon|[Tt]éléphone|[Tt]eléfono)"
LOCAL_PHONE = r"\d{3}[ .-]\d{4}"
#: What is looked for, in order of precedence where patterns begin at the same place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|gho|xox[bp])[-_][A-Za-z0-9_-]{16,}+)(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)",
    "card": r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+(?:[ \u00a0.()/-]{0,3}\d){7,15}|(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))\(?0\)?\d(?:[ \u00a0.()/-]{0,3}\d){7,13}|\(\d{2,4}\)(?:[ .-]?\d{2,4}){2,4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\d{3} \d{3}-\d{4}"
    rf"|(?<={PHONE_CUE}[:.]? ){LOCAL_PHONE})(?![\p{{L}}\p{{N}}])",
}
ANY = "|".join(PATTERNS.values())
#: Without a leading +, fewer digits than this are no phone number but a date, a version or a range.
PHONE_DIGITS = 9

#: International calling codes; all that don't begin with one of the shorter ones have three digits.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def kind_of(value: Column) -> Column:
    """The first kind whose pattern an entity has."""
    kinds = [F.when(value.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds, F.when(value.rlike(f"^{LOCAL_PHONE}$"), "phone"))


def check_sum(number: Column) -> Column:
    """The Luhn sum of a number's digits, a multiple of 10 for card numbers."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")

    def weighed(digit: Column, i: Column) -> Column:
        n = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)

    return F.aggregate(F.transform(digits, weighed), F.lit(0), lambda total, n: total + n)


def _number(key: str, value: Column, attempt: int, part: int | Column, below: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(key), F.sha2(F.concat_ws("\x1f", F.lit(key), value, F.lit(attempt)), 256), F.lit(part) if isinstance(part, int) else part), F.lit(below)).cast("int")


def _choice(options: tuple[str, ...] | str, number: Column) -> Column:
    return F.element_at(F.array(*(F.lit(x) for x in options)), number + 1)


def _scrambled(key: str, value: Column, attempt: int) -> Column:
    """Each letter or digit replaced by one of its alphabet and case; all else as it was. Hexadecimal stays so."""

    def change(c: Column, i: Column) -> Column:
        same = [F.when(F.lit(a).contains(c), F.substring(F.lit(a), _number(key, value, attempt, i, len(a)) + 1, F.lit(1))) for a in ALPHABETS]
        accented = F.when(c.rlike(r"\p{Ll}"), F.lit("e")).when(c.rlike(r"\p{Lu}"), F.lit("E"))
        return F.coalesce(F.when(hexadecimal, _choice("0123456789abcdef", _number(key, value, attempt, i, 16))), *same, accented, c)

    hexadecimal = value.rlike("^[0-9a-f]{32,}$")
    return F.array_join(F.transform(F.split(value, ""), change), "")


def draw(key: str, kind: Column, value: Column, attempt: int) -> Column:
    """The surrogate that an entity gets at its n-th draw.

    Numbers, codes and mail users keep their punctuation and the place of letters and
    digits, card numbers their check sum, phone and account numbers their country code or leading 0; mail domains become reserved ones. Names keep script
    and gender; surnames grow by a syllable and given names by a further name with each draw,
    so there is always a free one.
    """
    scrambled = _scrambled(key, value, attempt)
    country = F.regexp_extract(value, rf"^(?:\+\d{{1,3}}(?=[ \u00a0.(/-])|\+{COUNTRY}|\(?0|[A-Z]{{2}}(?=\d\d))", 0)
    local = F.concat(country, F.substring(scrambled, F.char_length(country) + 1, F.char_length(value)))
    octets = F.concat_ws(".", *(_number(key, value, attempt, i, 254) + 1 for i in range(4)))
    mail = F.concat(F.substring_index(scrambled, "@", 1), F.lit("@mail"), _number(key, value, attempt, -1, 1_000_000), F.lit(".example.org"))
    open_card = F.regexp_replace(scrambled, r"\d$", "0")
    card = F.regexp_replace(open_card, "0$", F.pmod(-check_sum(open_card), F.lit(10)).cast("string"))
    found = F.when(kind.isin("phone", "iban"), local).when(kind == "card", card).when(kind == "ip", octets).when(kind == "email", mail)
    for script, letters in (("cyrillic", r"\p{IsCyrillic}"), ("latin", ".")):
        here = value.rlike(letters)
        for gender in TITLES:
            options = GIVEN[gender, script]
            names = [_choice(options, _number(key, value, attempt, i, len(options))) for i in range(1 + attempt)]
            found = found.when((kind == gender) & here, F.concat_ws("-", *names))
        syllables = [_choice(SYLLABLES[script], _number(key, value, attempt, i, 16)) for i in range(4 + attempt)]
        found = found.when((kind == "surname") & here, F.initcap(F.concat(*syllables)))
    return found.otherwise(scrambled)


def _people(text: Column) -> Column:
    """The distinct parts of the names that a text introduces, as (value, kind); longer ones before their beginnings."""

    def introduced(gender: str) -> Column:
        def parts(name: Column) -> Column:
            tokens = F.split(name, " ")
            return F.transform(tokens, lambda t, i: F.struct(t.alias("value"), F.when(i == F.size(tokens) - 1, "surname").otherwise(gender).alias("kind")))

        return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(INTRODUCED[gender]), F.lit(1)), parts))

    found = [introduced(gender) for gender in INTRODUCED]
    return F.when(text.rlike(ANY_NAME), F.sort_array(F.array_distinct(F.concat(*found)), asc=False))


def _pattern(people: Column) -> Column:
    """What is looked for in a text: all kinds, and its people's surnames with or without given names before them."""

    def one_of(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda p: p["value"]), "|")

    surnames, given = F.filter(people, lambda p: p["kind"] == "surname"), F.filter(people, lambda p: p["kind"] != "surname")
    before = F.when(F.size(given) > 0, F.concat(F.lit("(?:(?:"), one_of(given), F.lit(") )*"))).otherwise("")
    names = F.concat(F.lit(r"|(?<![\p{L}\p{N}])"), before, F.lit("(?:"), one_of(surnames), F.lit(r")(?![\p{L}\p{N}])"))
    return F.concat(F.lit(ANY), F.coalesce(names, F.lit("")))


def _parts(value: Column, people: Column) -> Column:
    """An entity as (kind, value) parts: a name's given names and surname are entities of their own."""
    kind = kind_of(value)
    tokens = F.split(value, " ")

    def role(t: Column, i: Column) -> Column:
        return F.when(i == F.size(tokens) - 1, "surname").otherwise(F.get(F.filter(people, lambda p: (p["value"] == t) & (p["kind"] != "surname")), F.lit(0))["kind"])

    is_phone = value.startswith("+") | value.rlike(f"^{LOCAL_PHONE}$") | (F.char_length(F.regexp_replace(value, r"\D", "")) >= PHONE_DIGITS)
    plain = F.when(kind == "phone", F.when(is_phone, kind)).when(kind == "card", F.when(check_sum(value) % 10 == 0, kind)).otherwise(kind)
    return F.when(kind.isNull(), F.transform(tokens, lambda t, i: F.struct(role(t, i).alias("kind"), t.alias("value")))).otherwise(F.array(F.struct(plain.alias("kind"), value.alias("value"))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct entities (kind, value), no two surrogates of a kind alike.

    A surrogate must neither be an entity's own value nor another's surrogate. Of entities
    that draw the same one the smallest keeps it, and the others draw again.
    """
    open_, done, attempt = entities, None, 0
    while True:
        drawn = stored(open_.withColumn("surrogate", draw(key, F.col("kind"), F.col("value"), attempt)), "drawn")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        taken = entities.select("kind", F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        won = stored(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate"), "surrogates")
        done = won if done is None else done.union(won)
        open_ = stored(drawn.select("kind", "value").join(won, ["kind", "value"], "left_anti"), "undecided")
        attempt += 1
        if open_.isEmpty():
            return done


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in its texts and a column n_replaced, the number of entities replaced.

    Every row stays, and every column but an earlier n_replaced. A text without entities, null or empty, is unchanged and
    has 0. Equal entities get equal surrogates and different ones different surrogates in
    all rows, for the same key and corpus. Addresses, card and account numbers, phone
    numbers, network addresses and access tokens count, and names that the text introduces
    by a title, a common given name, a signature or "my name is", wherever it has their surname.
    """
    texts = docs.select(F.col(text_col).alias("_text")).where(F.col("_text").rlike(f"{ANY}|{ANY_NAME}"))
    named = texts.select("_text", F.sha2("_text", 256).alias("_key")).dropDuplicates(["_key"]).select("*", F.explode(F.array(_people(F.col("_text")))).alias("_people"))
    by_text = named.select("*", F.explode(F.array(_pattern(F.col("_people")))).alias("_pattern"))
    found = by_text.select("_key", "_people", "_pattern", F.posexplode(F.regexp_extract_all("_text", F.concat(F.lit("("), "_pattern", F.lit(")")), F.lit(1))).alias("_place", "_value"))
    places = found.select("_key", "_pattern", "_place", F.posexplode(_parts(F.col("_value"), F.col("_people"))).alias("_part", "_entity"))
    places = stored(places.select("_key", "_pattern", "_place", "_part", "_entity.kind", "_entity.value"), "entities")
    table = surrogate_table(places.where("kind is not null").select("kind", "value").distinct(), key)
    known = places.join(table, ["kind", "value"], "left").withColumn("_new", F.coalesce("surrogate", "value"))
    entity = F.struct("_place", "_part", "_new", F.col("surrogate").isNotNull().alias("_changed"))
    # Read from a table, the join's two sides are plain exchanges: Spark can then split the copies of a frequent text.
    lists = stored(known.groupBy("_key").agg(F.first("_pattern").alias("_pattern"), F.sort_array(F.collect_list(entity)).alias("_parts")), "replacements")
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), docs[text_col].alias("_text"))
    joined = own.join(lists, F.sha2("_text", 256) == F.col("_key"), "left")

    # A space goes before every part but an entity's first; the gaps of the text go before the first.
    gaps = F.split(F.col("_text"), F.col("_pattern"), -1)
    pieces = F.transform("_parts", lambda p: F.concat(F.when(p["_part"] == 0, F.get(F.col("_gaps"), p["_place"])).otherwise(F.lit(" ")), p["_new"]))
    split = joined.select("*", F.explode(F.array(F.when(F.col("_parts").isNotNull(), gaps))).alias("_gaps"))
    text = F.when(F.col("_parts").isNull(), F.col("_text")).otherwise(F.concat(F.array_join(pieces, ""), F.element_at("_gaps", -1)))
    replaced = F.coalesce(F.size(F.array_distinct(F.transform(F.filter("_parts", lambda p: p["_changed"]), lambda p: p["_place"]))), F.lit(0))
    return split.select(*(text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_replaced"), F.when(F.col("_parts").isNull(), 0).otherwise(replaced).alias("n_replaced"))
