"""Surrogates for personal data: each entity becomes another of its kind, the same one everywhere.

Entities are found by pattern: names by their title, and then wherever else the same document has
them without one. A surrogate is made from a keyed hash of the entity: digits become
digits, letters become letters of the same script, and names follow the gender of their title. The
marks and capitals of each mention are kept, so that one entity written in two ways gets one
surrogate written in those two ways. Surrogates that two entities share, or that are the name of
another entity, are made anew until all differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import broadcast_if_small, stored, text_or_empty
from churnscope.session import cut_lineage

FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña|г-жа|Госпожа"
MALE_TITLES = "Mr|Mister|Sir|Herr|Herrn|Monsieur|Señor|Don|г-н|Господин"
NEUTRAL_TITLES = "Dr|Prof|Professor|Mx"
# A capitalised word; the s of a genitive is no part of it.
_NAME = r"(?:\p{Lu}\p{L}+|\p{Lu}(?=['’-]\p{L}))(?:['’-](?!s(?!\p{L}))\p{L}+)*"
# Patterns of each kind; where several match, the first is taken.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-]++(?:\.[\w+-]++)*+@[\w-]++(?:\.[\w-]++)++",
    "secret": r"(?<![\w])(?:password|passwd|pwd|secret|token|api_key|apikey)[ ]?[=:][ ]?\"?[^\s\"]{6,}",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "card": r"(?<![\w.-])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){3,7}(?:[ ]?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])",
    "phone": r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}|\([0-9]{3}\)[ ]?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})(?![\w])",
    "social_number": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "name": rf"(?<![\p{{L}}])(?:{FEMALE_TITLES}|{MALE_TITLES}|{NEUTRAL_TITLES})\.?[ ]{_NAME}(?:[ ]{_NAME})?",
}
#: So often a surrogate is looked for in the format of the entity itself.
FORMAT_TURNS = 3
ANY_ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
ANY_NAME = rf"(?<![\p{{L}}]){_NAME}"
# Syllables of made-up names by script, and the endings that mark gender there.
SYLLABLES = {
    "latin": "ba be bi da de do fa fe ga ka ke la le li lo ma me mi na ne no pa ra re ri ro sa se si ta te ti to va ve vi",
    "cyrillic": "ба бе ви во га да де до жа за зи ка ко ла ле ли ма ме ми на не ни но па по ра ре ри ро са се та те ти то",
    "greek": "βα βε γα δα δε δη θα θε κα κο λα λε λι μα με μι να νε νι νο πα πε ρα ρε ρι ρο σα σε τα τε τι το φα φι χα",
}
ENDINGS = {
    "latin": {"female": "na", "male": "rd", "surname": "n"},
    "cyrillic": {"female": "на", "male": "р", "surname": "к"},
    "greek": {"female": "να", "male": "ς", "surname": "κης"},
}


def _kind(span: Column) -> Column:
    kind = None
    for name, pattern in PATTERNS.items():
        whole = span.rlike(f"^(?:{pattern})$")
        kind = F.when(whole, F.lit(name)) if kind is None else kind.when(whole, F.lit(name))
    return kind.otherwise(F.lit("name"))


def _plain(kind: Column, span: Column) -> Column:
    """What mentions of one entity have in common: spacing of numbers and the case of addresses don't matter."""
    numbers = kind.isin("card", "iban", "phone", "social_number")
    return F.when(numbers, F.regexp_replace(span, r"[^\p{L}\p{N}]", "")).when(kind == "email", F.lower(span)).otherwise(span)


def _draw(entity: Column, turn: Column, place: Column | int, size: int, key: str) -> Column:
    place = F.lit(place) if isinstance(place, int) else place
    return F.pmod(F.xxhash64(F.lit(key), entity, turn, place), F.lit(size)).cast("int")


def _script(text: Column) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic").when(text.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def _made_name(kind: Column, plain: Column, turn: Column, key: str) -> Column:
    made = None
    for script, syllables in SYLLABLES.items():
        parts = F.array(*[F.lit(s) for s in syllables.split()])
        count = len(syllables.split())
        body = F.transform(F.sequence(F.lit(1), turn + 3), lambda i: F.element_at(parts, _draw(plain, turn, i, count, key) + 1))
        ends = F.when(kind == "female", ENDINGS[script]["female"]).when(kind == "male", ENDINGS[script]["male"]).otherwise(ENDINGS[script]["surname"])
        name = F.initcap(F.concat(F.array_join(body, ""), ends))
        made = F.when(_script(plain) == script, name) if made is None else made.when(_script(plain) == script, name)
    return made


def _made_code(kind: Column, plain: Column, turn: Column, key: str) -> Column:
    """Replace digits by digits and letters by letters, but what tells the kind of code stays."""
    chars = F.split(plain, "")
    head = (
        F.when(kind == "secret", F.length(F.regexp_extract(plain, r"^\w+[ ]?[=:][ ]?\"?", 0)))
        .when(kind == "access_key", 4).when(kind == "iban", 2).when(kind.isin("card", "phone"), 1).otherwise(0)
    )
    tail = F.when(kind == "email", F.length(F.regexp_extract(plain, r"\.[\w-]+$", 0))).otherwise(0)
    octet = lambda i: F.element_at(F.split(F.substring(plain, F.lit(1), i), r"\."), -1)  # digits before this one

    def drawn(char: Column, i: Column) -> Column:
        digit = _draw(plain, turn, i, 10, key)
        # Parts of an IP address stay below 256 and don't begin with 0.
        long_part = F.substring(plain, i + 1, F.lit(3)).rlike("^[0-9]{3}")
        first = F.when(long_part, 1).otherwise(_draw(plain, turn, i, 9, key) + 1)
        digit = F.when((kind == "ip") & (octet(i) == ""), first).otherwise(digit)
        letter = lambda alphabet: F.substring(F.lit(alphabet), _draw(plain, turn, i, len(alphabet), key) + 1, F.lit(1))
        small = letter("abcdefghijklmnopqrstuvwxyz")
        return (
            F.when((i < head) | (i >= F.length(plain) - tail), char)
            .when(char.rlike("[0-9]"), digit.cast("string"))
            .when(char.rlike("[a-f]") & (kind == "secret"), letter("abcdef"))
            .when(char.rlike("[a-z]"), small).when(char.rlike("[A-Z]"), F.upper(small))
            .when(char.rlike(r"\p{IsCyrillic}"), letter("абвгдежзиклмнопрстуфхцчшэюя"))
            .when(char.rlike(r"\p{IsGreek}"), letter("αβγδεζηθικλμνξοπρστυφχψω"))
            .when(char.rlike(r"\p{L}"), small).otherwise(char)
        )

    made = F.array_join(F.transform(chars, drawn), "")
    # Short addresses may use up all values of their format; the next turns then leave it.
    wide = turn >= FORMAT_TURNS
    octets = F.concat_ws(".", *[(_draw(plain, turn, -i, 254, key) + 1).cast("string") for i in range(1, 5)])
    longer = F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), plain, turn.cast("string")), 256), 1, 12), made)
    return F.when(kind == "card", _with_check_digit(made)).when(wide & (kind == "ip"), octets).when(wide & (kind == "email"), longer).otherwise(made)


def _with_check_digit(number: Column) -> Column:
    """The card number with its last digit set so that the weighted digit sum is a multiple of ten."""
    digits = F.split(F.substring(number, 1, 15), "")
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(digits, lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    total = F.aggregate(values, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, 1, 15), F.pmod(F.lit(10) - total % 10, F.lit(10)).cast("string"))


def _written_like(mention: Column, surrogate: Column) -> Column:
    """The surrogate's letters and digits with the separators of the mention."""
    marks = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    letters = F.regexp_replace(surrogate, r"[^\p{L}\p{N}]", "")

    def step(done: Column, char: Column) -> Column:
        taken = char.rlike(r"[\p{L}\p{N}]")
        own = F.substring(letters, done["next"], F.lit(1))
        own = F.when(char.rlike(r"\p{Lu}"), F.upper(own)).otherwise(own)
        return F.struct(F.concat(done["text"], F.when(taken, own).otherwise(char)).alias("text"), (done["next"] + taken.cast("int")).alias("next"))

    return F.aggregate(F.split(mention, ""), marks, step, lambda done: done["text"])


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, plain) of ``entities``, no two alike within a family of kinds."""
    name = F.col("kind").isin("female", "male", "surname")
    made = F.when(name, _made_name(F.col("kind"), F.col("plain"), F.col("turn"), key)).otherwise(_made_code(F.col("kind"), F.col("plain"), F.col("turn"), key))
    known = cut_lineage(entities.select("kind", "plain").distinct().withColumn("turn", F.lit(0)).withColumn("surrogate", made))
    settled = None
    while True:
        # The first entity keeps a shared surrogate; one that equals a real entity is given up.
        owner = known.groupBy("kind", "surrogate").agg(F.min("plain").alias("owner"))
        if settled is not None:
            taken = settled.select("kind", "surrogate", F.lit(True).alias("taken"))
            owner = owner.join(taken, ["kind", "surrogate"], "left")
        else:
            owner = owner.withColumn("taken", F.lit(None).cast("boolean"))
        real = entities.select("kind", F.col("plain").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        judged = known.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        good = (F.col("owner") == F.col("plain")) & F.col("taken").isNull() & F.col("real").isNull()
        judged = cut_lineage(judged.withColumn("good", good).select("kind", "plain", "turn", "surrogate", "good"))
        fresh = judged.where("good").drop("good")
        settled = fresh if settled is None else settled.unionByName(fresh)
        left = judged.where("not good").select("kind", "plain", (F.col("turn") + 1).alias("turn"))
        if left.isEmpty():
            return settled.select("kind", "plain", "surrogate")
        known = cut_lineage(left.withColumn("surrogate", made))


def _cased_like(mention: Column, surrogate: Column) -> Column:
    upper = (F.upper(mention) == mention) & (F.length(mention) > 1)
    return F.when(upper, F.upper(surrogate)).otherwise(surrogate)


def _untitled_replaced(piece: Column, names: Column) -> Column:
    """text: ``piece`` with the surrogates of ``names`` (a map) for its capitalised words; n: how many names that were."""
    words, between = F.regexp_extract_all(piece, F.lit(ANY_NAME), F.lit(0)), F.split(piece, ANY_NAME, -1)
    known = F.transform(words, lambda word: F.struct(word.alias("word"), F.try_element_at(names, F.initcap(word)).alias("surrogate")))
    start = F.struct(F.element_at(between, 1).alias("text"), F.lit(0).alias("n"), F.lit(False).alias("named"))
    # Each word with what follows it; names with only a space between them are one mention.
    steps = F.zip_with(known, F.slice(between, F.lit(2), F.size(between)), lambda w, after: F.struct(w.alias("w"), after.alias("after")))

    def step(done: Column, item: Column) -> Column:
        word, surrogate = item["w"]["word"], item["w"]["surrogate"]
        named = surrogate.isNotNull()
        text = F.concat(done["text"], F.when(named, _cased_like(word, surrogate)).otherwise(word), item["after"])
        return F.struct(text.alias("text"), (done["n"] + (named & ~done["named"]).cast("int")).alias("n"), (named & (item["after"] == " ")).alias("named"))

    return F.aggregate(steps, start, step, lambda done: F.struct(done["text"].alias("text"), done["n"].alias("n")))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text and n_entities of every row of ``docs`` (doc_id, text), personal data replaced.

    The same ``key`` and tables give the same surrogates. Texts without entities stay as they are;
    null texts stay null. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    spans = F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0))
    found = rows.select("text_key", spans.alias("spans")).where(F.size("spans") > 0).dropDuplicates(["text_key"])
    found = found.select("text_key", F.posexplode("spans").alias("place", "span")).withColumn("kind", _kind(F.col("span")))
    # The title stays and tells the gender; given name and surname are entities of their own.
    parts = F.split("span", " ")
    gender = F.when(F.element_at(parts, 1).rlike(f"^(?:{FEMALE_TITLES})"), "female").when(F.element_at(parts, 1).rlike(f"^(?:{MALE_TITLES})"), "male").otherwise("surname")
    words = F.slice(parts, F.lit(2), F.size(parts))
    named = F.transform(words, lambda w, i: F.struct(F.when((i == 0) & (F.size(words) > 1), gender).otherwise("surname").alias("kind"), w.alias("mention")))
    whole = F.array(F.struct(F.col("kind").alias("kind"), F.col("span").alias("mention")))
    atoms = found.select("text_key", "place", "span", "kind", F.posexplode(F.when(F.col("kind") == "name", named).otherwise(whole)).alias("word", "atom"))
    title = F.when((F.col("kind") == "name") & (F.col("word") == 0), F.concat(F.element_at(parts, 1), F.lit(" "))).otherwise(F.lit(""))
    mention = F.col("atom.mention")
    plain = F.when(F.col("kind") == "name", F.initcap(mention)).otherwise(_plain(F.col("kind"), mention))
    atoms = stored(atoms.select("text_key", "place", "word", title.alias("title"), F.col("atom.kind").alias("kind"), mention.alias("mention"), plain.alias("plain")), "entities")
    table = surrogate_table(atoms, key)
    is_name = F.col("kind").isin("female", "male", "surname")
    own_format = (F.col("kind") == "ip") | ((F.col("kind") == "email") & (F.length("surrogate") != F.length("plain")))
    written = F.when(is_name, _cased_like(F.col("mention"), F.col("surrogate"))).when(own_format, F.col("surrogate")).otherwise(_written_like(F.col("mention"), F.col("surrogate")))
    spelled = atoms.join(table, ["kind", "plain"]).select("text_key", "place", "word", F.concat("title", written).alias("written"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "word", "written")))
    # A word that is both given name and surname in a document is taken as at its first mention.
    names = atoms.where(is_name).join(table, ["kind", "plain"]).groupBy("text_key", "plain").agg(F.min_by("surrogate", F.struct("place", "word")).alias("surrogate"))
    names = names.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("plain", "surrogate"))).alias("names"))
    lists = stored(spelled.groupBy("text_key").agg(in_order.alias("written")).join(names, "text_key", "left"), "surrogates")
    plain_piece = lambda piece: F.struct(piece.alias("text"), F.lit(0).alias("n"))
    pieces = F.transform(F.split("text", ANY_ENTITY, -1), lambda piece: F.when(F.col("names").isNull(), plain_piece(piece)).otherwise(_untitled_replaced(piece, F.col("names"))))
    at_place = lambda i: F.array_join(F.transform(F.filter("written", lambda w: w["place"] == i), lambda w: w["written"]), " ")
    text = F.array_join(F.transform("pieces", lambda piece, i: F.concat(piece["text"], at_place(i))), "")
    untitled = F.aggregate("pieces", F.lit(0), lambda total, piece: total + piece["n"])
    n = F.size(F.array_distinct(F.transform("written", lambda w: w["place"]))) + untitled
    out = rows.join(broadcast_if_small(lists), "text_key", "left").withColumn("pieces", F.when(F.col("written").isNotNull(), pieces))
    return out.select("doc_id", F.when(F.col("written").isNull(), F.col("text")).otherwise(text).alias("text"), F.when(F.col("written").isNull(), 0).otherwise(n).alias("n_entities"))
