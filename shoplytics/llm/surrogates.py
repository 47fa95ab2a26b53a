"""Replacing personal data and secrets by keyed surrogates of the same type and format.

The same entity gets the same surrogate throughout the corpus, and no two
entities share one. Surrogates are drawn from a keyed hash; the few that
collide, with each other or with an entity that really occurs, are drawn
again. Only those few travel by a join, all others are computed in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import stored

# Titles by gender and script; the name after them is replaced.
TITLES = {
    ("f", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"),
    ("m", "latin"): ("Mr", "Herr", "Monsieur", "Sr", "Señor"),
    ("n", "latin"): ("Dr", "Prof", "Doctor", "Professor", "Dra", "Profesor"),
    ("f", "cyrillic"): ("г-жа", "госпожа"),
    ("m", "cyrillic"): ("г-н", "господин"),
}
# Frequent given names by gender; one of them before another capitalised word begins a name without a title.
# Names that are also words or places, such as Grace, Mark or Victoria, are left out.
KNOWN_NAMES = {
    "f": ("Alice", "Amanda", "Amy", "Ana", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Brigitte", "Camille", "Carmen",
          "Caroline", "Catherine", "Christina", "Christine", "Claudia", "Deborah", "Elena", "Elisabeth", "Elizabeth", "Emily",
          "Emma", "Hannah", "Heather", "Helen", "Isabel", "Jane", "Janet", "Jennifer", "Jessica", "Julia", "Julie", "Karen",
          "Katherine", "Laura", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie", "Martina", "Mary", "Melissa", "Michelle",
          "Monika", "Nancy", "Nathalie", "Nicole", "Olivia", "Patricia", "Petra", "Rachel", "Rebecca", "Sabine", "Sandra",
          "Sara", "Sarah", "Sophie", "Stephanie", "Susan", "Teresa", "Ursula"),
    "m": ("Adam", "Alexander", "Andreas", "Andrew", "Antonio", "Benjamin", "Brian", "Carlos", "Charles", "Christopher", "Daniel",
          "David", "Diego", "Edward", "Eric", "Francisco", "Gary", "George", "Hans", "Henry", "James", "Jason", "Javier",
          "Jeffrey", "John", "Jonathan", "Jorge", "Joseph", "Juan", "Jürgen", "Kevin", "Klaus", "Louis", "Lucas", "Luis",
          "Manuel", "Martin", "Matthew", "Michael", "Miguel", "Nicolas", "Pablo", "Patrick", "Paul", "Pedro", "Peter",
          "Philippe", "Pierre", "Rafael", "Richard", "Robert", "Ryan", "Sergio", "Simon", "Stefan", "Stephen", "Steven",
          "Thomas", "Timothy", "Walter", "William", "Wolfgang"),
}
GIVEN_NAMES = {
    ("f", "latin"): ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Sara"),
    ("m", "latin"): ("Adam", "Daniel", "David", "Felix", "Lucas", "Martin", "Oscar", "Simon"),
    ("n", "latin"): ("Alex", "Chris", "Dana", "Jamie", "Kim", "Robin", "Sam", "Toni"),  # either gender
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("m", "cyrillic"): ("Антон", "Борис", "Иван", "Лев", "Максим", "Олег", "Павел", "Роман"),
}
SYLLABLES = {
    "latin": ("ba", "de", "fi", "ga", "ho", "ka", "le", "mi", "no", "pe", "ra", "si", "to", "va", "we", "zu"),
    "cyrillic": ("ба", "ве", "го", "да", "жи", "за", "ка", "ле", "ми", "но", "ра", "си", "та", "фе", "ха", "чу"),
}
SURNAME_ENDS = {"latin": "rn", "cyrillic": "нов"}

TITLE = "(?:%s)" % "|".join(t for titles in TITLES.values() for t in titles)
START, END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
OFFICE = "Ambassador|Chairman|Chancellor|Director|Justice|Mayor|Minister|President|Secretary|Speaker"  # Mr President
# A part of a name: Smith, McDonald, O'Brien, Smith-Jones; no title, office or suffix.
WORD = rf"(?!(?:{TITLE}|{OFFICE}|Jr|II|III|IV){END})\p{{Lu}}(?:[\p{{L}}\p{{M}}]|['’-]\p{{Lu}})++"
INITIALS = r"(?:\p{Lu}(?![\p{L}\p{M}'’])\.?[ -]?)*+"
PARTICLE = r"(?:(?:(?:van|von|de|ten|ter)(?: der| den| de| la| las| los)?|del|della|da|di|du|dos|bin|ibn) )?(?:(?:d|l|al|el)['’-])?"
TITLED = rf"{START}{TITLE}\.?(?: {PARTICLE}{INITIALS}{WORD})+"
KNOWN = "(?:%s)" % "|".join(name for names in KNOWN_NAMES.values() for name in names)
PLACE = "Airport|Avenue|Bridge|College|Hospital|Island|Park|River|Road|School|Square|Station|Street|University"  # Paul Street
UNTITLED = rf"(?=\p{{Lu}}){START}{KNOWN}(?: {KNOWN}{END})*+ {PARTICLE}{INITIALS}(?!(?:{PLACE}){END}){WORD}"
SECRET_NAME = r"(?i:password|passwd|token|secret|api[_-]?key) ?[=:] ?[\"']?"
PATTERN = (
    r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"  # e-mail address
    r"|(?<![\p{L}\p{N}_])(?:"
    r"(?<!(?i:version|release|build) )\d{1,3}(?:\.\d{1,3}){3}"  # IP address
    r"|(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}"  # IP address, version 6
    r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"  # bank account, IBAN
    r"|\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4}[ -]?\d{6}[ -]?\d{5}"  # payment card
    r"|\d{3}-\d{2}-\d{4}"  # social security number
    r"|AKIA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{20,}|[0-9a-f]{32,}|[0-9A-F]{32,}"  # access keys, token
    rf"|{SECRET_NAME}(?=[+/_-]*+[A-Za-z0-9])[A-Za-z0-9+/_-]{{6,}}"
    r")(?![\p{L}\p{N}_])"
    r"|(?<![\p{L}\p{N}_])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"  # phone number
    r"|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
)
HINT = "[0-9@=:]"  # in everything but names


DRAWS_OF_A_LENGTH = 4  # after so many, surrogates get a character longer, so that there are always enough


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal detail and secret in ``text`` replaced, and ``n_chars`` renewed if present.

    Found are e-mail and IP addresses, phone, card and social security numbers,
    access keys, passwords and tokens, and names after a title or that begin
    with a frequent given name, whose parts are then replaced wherever they stand in that text. Each part of a name has its
    own surrogate, so a person stays the same with and without the given name.
    Numbers keep their layout, card numbers a valid check digit, names their gender and script, addresses their type. Texts
    without any, null and empty texts stay as they are; so do all other
    columns, whatever their names. ``key`` decides the surrogates: keep it
    secret, and use it again to get the same ones.
    """
    named = docs.select("doc_id", "text", _names(F.col("text")).alias("names"))
    found = named.select("doc_id", "names", _found(F.col("text"), F.col("names")).alias("found"))
    entities = F.explode(F.array_distinct(F.transform("found", lambda found: _entity(found, F.col("names")))))
    mentions = stored(found.select("doc_id", entities.alias("entity")).select("doc_id", "entity.*"), "mentions")
    redrawn = _redrawn(mentions.select("kind", "identity").distinct(), key)
    rows, draws = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row")), None
    if not redrawn.isEmpty():
        again = F.collect_set(F.struct(F.concat("kind", "identity"), "draw"))
        by_doc = (mentions.join(redrawn, ["kind", "identity"]).groupBy(F.col("doc_id").alias("of_doc"))
                  .agg(F.map_from_entries(again).alias("draws")))
        rows, draws = rows.join(by_doc, F.col("row.doc_id").eqNullSafe(F.col("of_doc")), "left"), F.col("draws")

    def surrogate(found: Column) -> Column:
        def of_entity(entity: Column) -> Column:
            draw = F.lit(0)
            if draws is not None:
                draw = F.coalesce(F.try_element_at(draws, F.concat(entity["kind"], entity["identity"])), draw)
            return _once(_draw(entity["kind"], entity["identity"], draw, key),
                         lambda new: _in_layout(found, entity["kind"], new, F.col("names")))

        return _once(_entity(found, F.col("names")), of_entity)

    between = F.split(F.col("row.text"), _pattern(F.col("names")))
    put = F.zip_with(between, F.transform("found", surrogate), lambda text, new: F.concat(text, F.coalesce(new, F.lit(""))))
    text = F.when(F.size("found") > 0, F.array_join(put, "")).otherwise(F.col("row.text"))
    replaced = (rows.withColumn("names", _names(F.col("row.text")))
                .withColumn("found", _found(F.col("row.text"), F.col("names")))).select("row", text.alias("text"))
    renewed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return replaced.select(*(renewed.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time."""
    return F.get(F.transform(F.array(value), lambda known: use(known)), F.lit(0))


def _names(text: Column) -> Column:
    """The parts of all names that follow a title or begin with a known given name, surnames first."""
    def parts(mention: Column) -> Column:
        titled = lambda wanted: mention.rlike(r"^(?:%s)\.? " % "|".join(
            t for group, titles in TITLES.items() if wanted in group for t in titles))
        feminine = titled("f") | mention.rlike("^(?:%s) " % "|".join(KNOWN_NAMES["f"]))
        either, script = titled("n"), F.when(titled("cyrillic"), "cyrillic").otherwise("latin")
        words = F.regexp_extract_all(F.regexp_replace(mention, rf"^{TITLE}\.? ", ""), F.lit(START + WORD), 0)

        def part(word: Column, i: Column) -> Column:
            given, plain = i < F.size(words) - 1, F.initcap(word)
            ending = F.when(~given & feminine & (script == "cyrillic"), "а").otherwise("")
            return F.struct(
                given.alias("given"), word.alias("word"),
                F.concat_ws(" ", F.when(~given, "surname").when(feminine, "f").when(either, "n").otherwise("m"), script).alias("kind"),
                F.when(ending == "а", F.regexp_replace(plain, "(?<=[оеё]в|[иы]н)а$", "")).otherwise(plain).alias("identity"),
                ending.alias("ending"))

        return F.transform(words, part)

    return F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(f"{TITLED}|{UNTITLED}"), 0), parts))))


def _pattern(names: Column) -> Column:
    """What to replace in a text with these names: also every part of them, and initials before one."""
    words = F.array_join(F.sort_array(F.transform(names, lambda name: name["word"]), asc=False), "|")  # longer ones first
    word = F.concat(F.lit("(?:"), words, F.lit(f"){END}"))
    initial = rf"\p{{Lu}}(?:\.|(?<![AI])(?= ))(?=[ -]?{INITIALS}"  # A and I without a dot are words
    return F.when(F.size(names) > 0, F.concat(F.lit(f"{PATTERN}|{START}(?:"), word, F.lit(f"|{initial}"), word, F.lit("))"))
                  ).otherwise(PATTERN)


def _found(text: Column, names: Column) -> Column:
    """All entities of a text as written, in order."""
    return F.when((F.size(names) > 0) | text.rlike(HINT), F.regexp_extract_all(text, _pattern(names), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def _name(found: Column, names: Column) -> Column:
    """The part of a name that a word or an initial stands for; null if none."""
    initial = found.rlike(r"^\p{Lu}\.?$")
    return F.get(F.filter(names, lambda name: F.when(initial, name["given"] & name["word"].startswith(F.left(found, F.lit(1))))
                          .otherwise(name["word"] == found)), F.lit(0))


def _entity(found: Column, names: Column | None = None) -> Column:
    """(kind, identity): two spellings with the same identity mean the same entity."""
    kind = F.when(found.contains("@"), "mail").when(found.rlike(f"^{SECRET_NAME}"), "secret")
    kind = kind.when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip").when(found.rlike("^(?:AKIA|gh[oprsu]_)"), "key")
    kind = kind.when(found.rlike("^[0-9A-Fa-f]*:[0-9A-Fa-f:]+$"), "ip6").when(found.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), "token").when(found.rlike("[0-9]"), "number")
    kind = kind.when(found.rlike(r"^\p{IsCyrillic}\.?$"), "m cyrillic").when(found.rlike(r"^\p{Lu}\.?$"), "m latin").otherwise("name")
    identity = (F.when(kind == "mail", F.lower(found)).when(kind == "number", F.regexp_replace(found, r"\D", ""))
                .when(kind == "secret", F.regexp_replace(found, f"^{SECRET_NAME}", ""))
                .when(kind.contains(" "), F.left(found, F.lit(1))).otherwise(found))
    if names is not None:
        name = _name(found, names)
        kind, identity = F.coalesce(name["kind"], kind), F.coalesce(name["identity"], identity)
    return F.struct(kind.alias("kind"), identity.alias("identity"))


def _draw(kind: Column, identity: Column, draw: Column, key: str) -> Column:
    """The identity that replaces another, from a keyed hash."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, identity, draw), 512)  # 128 hexadecimal digits
    return _once(digest, lambda digest: _from_digest(kind, identity, draw, key, digest))


def _from_digest(kind: Column, identity: Column, draw: Column, key: str, digest: Column) -> Column:
    blocks = F.sequence(F.lit(0), F.floor(F.char_length(identity) / 128).cast("int"))
    long_digest = F.array_join(F.transform(
        blocks, lambda i: F.when(i == 0, digest).otherwise(F.sha2(F.concat_ws("\n", digest, i), 512))), "")
    more = F.right(digest, F.floor(draw / DRAWS_OF_A_LENGTH).cast("int"))
    number = lambda start, below: F.conv(F.substr(digest, F.lit(start), F.lit(6)), 16, 10).cast("long") % below
    octet = lambda start: number(start, F.when(draw < 4 * DRAWS_OF_A_LENGTH, 256).otherwise(1000))

    def same_shape(text: Column, keep: int) -> Column:
        def letter(old: Column, i: Column) -> Column:
            hexadecimal = F.substr(digest, i % 128 + 1, F.lit(1))
            low = F.translate(hexadecimal, "0123456789abcdef", "bcdfghjkmnpqrstv")
            return (F.when(i < keep, old).when(old.rlike("[0-9]"), F.translate(hexadecimal, "abcdef", "246813"))
                    .when(old.rlike(r"\p{Lu}"), F.upper(low)).when(old.rlike(r"\p{L}"), low).otherwise(old))

        return F.array_join(F.transform(F.split(text, ""), letter), "")

    valid = lambda number: F.call_function("luhn_check", number)

    def with_check_digit(number: Column) -> Column:
        start = F.left(number, F.char_length(number) - 1)
        complete = F.transform(F.array(*(F.lit(str(digit)) for digit in range(10))), lambda last: F.concat(start, last))
        return F.get(F.filter(complete, valid), F.lit(0))

    is_card = F.char_length(identity).between(15, 16) & valid(identity)
    domain = F.sha2(F.concat_ws("\n", F.lit(key), F.substring_index(identity, "@", -1)), 256)
    drawn = (F.when(kind == "mail", F.concat(same_shape(F.substring_index(identity, "@", 1), 0), more, F.lit("@mail-"),
                                             F.left(domain, F.lit(8)), F.lit(".example")))
             .when(kind == "ip", F.concat_ws(".", number(1, 223) + 1, octet(7), octet(13), octet(19)))
             .when(kind == "ip6", F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substr(digest, F.lit(i), F.lit(4))) for i in range(1, 25, 4)), more))
             .when(identity.rlike("^[0-9a-f]{16,}$") & kind.isin("token", "secret"),
                   F.concat(F.left(long_digest, F.char_length(identity)), more))
             .when(kind == "key", same_shape(identity, 4))
             .when(kind == "number", _once(
                 F.concat(same_shape(identity, 1), F.translate(more, "abcdef", "246813")),
                 lambda number: F.when(is_card, with_check_digit(number)).otherwise(number))))
    for script, end in SURNAME_ENDS.items():
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        middle = F.transform(F.sequence(F.lit(0), draw + 3), lambda i: F.get(
            syllables, F.conv(F.substr(digest, i + 7, F.lit(1)), 16, 10).cast("int")))
        drawn = drawn.when(kind == f"surname {script}", F.concat(F.initcap(F.array_join(middle, "")), F.lit(end)))
        for gender in (gender for gender, known in GIVEN_NAMES if known == script):
            names = GIVEN_NAMES[gender, script]
            given = F.get(F.array(*map(F.lit, names)), number(1, len(names)).cast("int"))
            longer = F.slice(middle, 1, F.when(draw > 0, draw + 1).otherwise(0))
            drawn = drawn.when(kind == f"{gender} {script}", F.concat(given, F.array_join(longer, "")))
    return drawn.otherwise(F.concat(same_shape(identity, 0), more))


def _in_layout(found: Column, kind: Column, new: Column, names: Column) -> Column:
    """A drawn identity written the way the entity was."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def fill(so_far: Column, old: Column) -> Column:
        digit = old.rlike("[0-9]")
        return F.struct(F.concat(so_far["text"], F.when(digit, F.substr(new, so_far["used"] + 1, F.lit(1))).otherwise(old))
                        .alias("text"), (so_far["used"] + digit.cast("int")).alias("used"))

    rest = lambda filled: F.concat(filled["text"], F.substr(new, filled["used"] + 1, F.char_length(new)))
    return (F.when(kind == "number", F.aggregate(F.split(found, ""), start, fill, rest))
            .when(kind == "secret", F.concat(F.regexp_extract(found, f"^{SECRET_NAME}", 0), new))
            .when(found.rlike(r"^\p{Lu}\.?$"), F.concat(F.left(new, F.lit(1)), F.substr(found, F.lit(2))))
            .when(kind.contains(" "), _once(F.concat(new, _name(found, names)["ending"]), lambda name: F.when(
                found == F.upper(found), F.upper(name)).otherwise(name))).otherwise(new))


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, identity, draw)`` of the entities whose first surrogate was taken, with the draw that is free."""
    drawn = stored(entities, "entities").withColumn("draw", F.lit(0))
    real = drawn.select("kind", F.col("identity").alias("value"), F.lit(-1).alias("draw"), F.lit("").alias("identity"))
    while True:
        values = drawn.select("kind", _draw(F.col("kind"), F.col("identity"), F.col("draw"), key).alias("value"),
                              "draw", "identity")
        first_come = Window.partitionBy("kind", "value").orderBy("draw", "identity")
        losers = stored(values.union(real).withColumn("place", F.row_number().over(first_come))
                        .where("place > 1 and draw >= 0").select("kind", "identity", (F.col("draw") + 1).alias("draw")),
                        "collisions")
        if losers.isEmpty():
            return drawn.where("draw > 0")
        drawn = stored(drawn.join(losers, ["kind", "identity"], "left_anti").union(losers), "surrogates")
