"""Personal data replaced by keyed stand-ins of the same type and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tessera.workspace import stored


#: Forms of address that announce a person's name, by gender.
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
MALE = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
#: Four numbers with dots, but not after a word that makes them a version.
ADDRESS = r"(?<!(?i:version|release|build|ver|ver\.|v|v\.) )(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: Phone numbers, identity numbers, then card and account numbers of 13 to 19 digits, but no book numbers.
NUMBER = (r"\+\d{1,3} ?\(\d{1,4}\) ?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:(?! (?:\d{1,3}\.){3})[ .-]?\d{2,4}){2,5}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
          r"|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)|(?!97[89](?:[ -]?\d){10}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?!\d)")
#: Country codes of phone numbers: one digit, two digits, else three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Keys and tokens, then international account numbers.
CODE = (r"[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])|(?:sk|pk|ghp|gho|xoxb|AKIA|AIza)[A-Za-z0-9_-]{16,}+"
        r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])")
#: A capitalized word of two letters or more, without the ending of a possessive.
NAME = r"\p{Lu}(?=['-]?\p{L})\p{L}*+(?:['-](?!s(?!\p{L}))\p{L}++){0,5}"
PERSON = r"(?:" + "|".join(FEMALE + MALE) + rf")\.? {NAME}(?: {NAME}){{0,2}}"
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{EMAIL}|{ADDRESS}|{NUMBER}|{CODE}|{PERSON})"
#: Syllables of invented names and the endings of given names, by script: female, then male.
SYLLABLES = {"latin": "ba be bi do da fe ga ha jo ka ke li lo ma mi na ne no ra re ri ro sa se ta te ti va ve zo",
             "cyrillic": "ба бе ви го да же ка ки ла ле ли ма ми на не ни по ра ре ро са се та те ти ва ве за зо фе",
             "greek": "βα γε δι δο θα κα κε λα λε λι μα μι να νε νι πα πε ρα ρε ρο σα σε τα τε τι φα φι χα χε ζω"}
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н"), "greek": ("να", "ς")}


def _choice(digest: Column, place: Column | int, options: Column | int) -> Column:
    """A whole number below ``options``, fixed by the digest and a place in the text."""
    return F.pmod(F.xxhash64(digest, F.lit(place) if isinstance(place, int) else place),
                  F.lit(options) if isinstance(options, int) else options).cast("int")


def _reshaped(text: Column, digest: Column, keep: Column | int = 0) -> Column:
    """``text`` with new digits for digits and letters for letters after the first ``keep`` characters."""
    last = F.when(text.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def fresh(c: Column, i: Column) -> Column:
        return (F.when(i < keep, c).when(c.rlike("[0-9]"), _choice(digest, i, 10).cast("string"))
                .when(c.rlike(r"\p{L}"), F.char(_choice(digest, i, last) + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), fresh), "")


def _invented(kind: Column, digest: Column, attempt: Column) -> Column:
    """A name of the script and gender in ``kind`` (``given|script|gender`` or ``surname|script``)."""
    out = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        parts = F.split(F.lit(syllables), " ")
        body = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3) + (attempt / 4).cast("int")),
                                        lambda i: F.get(parts, _choice(digest, i, len(syllables.split())))), "")
        female, male = ENDINGS[script]
        end = F.when(kind.endswith("|female"), female).when(kind.endswith("|male"), male).otherwise("")
        out = F.when(kind.contains(script), F.concat(body, end)).otherwise(out)
    return out


def surrogate(kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """The stand-in for an entity in plain form; another ``attempt`` gives another one."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string")).cast("binary"), 256)
    number = _reshaped(plain, digest, F.when(kind == "phone", 1).when(kind == "phone abroad", F.length(F.regexp_extract(plain, COUNTRY, 0)))
                       .otherwise(0))
    stem = F.left(number, F.char_length(number) - 1)
    valid = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(stem, d.cast("string"))),
                           lambda n: F.call_function("luhn_check", n)), F.lit(0))
    local, domain = F.split_part(plain, F.lit("@"), F.lit(1)), F.split_part(plain, F.lit("@"), F.lit(2))
    host = F.left(F.sha2(F.concat_ws("|", F.lit(key), domain).cast("binary"), 256), F.lit(6))
    # Short names run out of stand-ins soon, so later attempts get longer.
    more = F.when(attempt > 2, _choice(digest, -1, 1_000_000).cast("string")).otherwise("")
    return (F.when(kind == "email", F.concat(_reshaped(local, digest), more, F.lit("@m"), host, F.lit(".example.net")))
            .when(kind == "address", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)),
                                                              lambda i: (_choice(digest, i, 254) + 1).cast("string")), "."))
            .when(kind == "code", _reshaped(plain, digest, F.when(plain.rlike("^[a-z]{2}[0-9]{2}"), 2).otherwise(0)))
            .when(kind == "number", F.when(F.call_function("luhn_check", plain), valid).otherwise(number))
            .when(kind.startswith("phone"), number).otherwise(_invented(kind, digest, attempt)))


def _parts(entity: Column) -> Column:
    """An entity as an array of ``kind, plain, shown``: one part, or a form of address and the names after it."""
    part = lambda kind, plain, shown: F.struct(kind.alias("kind"), plain.alias("plain"), shown.alias("shown"))
    one = lambda kind, plain: F.array(part(F.lit(kind), plain, entity))
    digits = F.regexp_replace(entity, r"[^0-9]", "")
    words = F.split(entity, " ")
    gender = F.when(words[0].rlike(f"^(?:{'|'.join(FEMALE)})"), "female").otherwise("male")

    def named(word: Column, i: Column) -> Column:
        script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
        kind = F.when(i == 0, "as is").when(i == F.size(words) - 1, F.concat(F.lit("surname|"), script))
        return part(kind.otherwise(F.concat(F.lit("given|"), script, F.lit("|"), gender)), F.lower(word), word)

    return (F.when(entity.contains("@"), one("email", F.lower(entity)))
            .when(entity.rlike(f"^{ADDRESS}$"), one("address", entity))
            .when(entity.rlike(r"^[0-9 -]{13,}$"), one("number", digits))
            .when(entity.rlike(r"^\+[0-9 ().-]+$"), one("phone abroad", digits))
            .when(entity.rlike(r"^[(0-9][0-9 ().-]+$"), one("phone", digits))
            .when(entity.rlike(f"^(?:{CODE})$"), one("code", F.lower(F.regexp_replace(entity, " ", ""))))
            .otherwise(F.transform(words, named)))


def _laid_out(shown: Column, fresh: Column, kind: Column) -> Column:
    """``fresh`` written like ``shown``: the same separators and the same case."""
    filled = F.aggregate(F.split(shown, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda s, c: F.when(
        c.rlike(r"[\p{L}\p{N}_]|-") & (kind == "code") | c.rlike("[0-9]"),
        F.struct(F.concat(s["out"], F.substring(fresh, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: s["out"])
    text = F.when(kind.isin("phone", "phone abroad", "number", "code"), filled).otherwise(fresh)
    named = kind.startswith("given") | kind.startswith("surname")
    return (F.when((shown == F.upper(shown)) & (F.char_length(shown) > 1), F.upper(text))
            .when(named, F.initcap(text)).otherwise(text))


def _settled(entities: DataFrame, key: str) -> DataFrame | None:
    """The attempts of entities whose first stand-in is taken or is itself someone's real data."""
    fresh = lambda attempt: surrogate(F.col("kind"), F.col("plain"), attempt, key)
    tried = stored(entities.withColumn("attempt", F.lit(0)).withColumn("fresh", fresh(F.lit(0))), "stand-ins")
    order, clashed = Window.partitionBy("kind", "fresh").orderBy("attempt", "plain"), False
    while True:
        real = entities.select("kind", F.col("plain").alias("fresh"), F.lit(True).alias("real"))
        judged = (tried.withColumn("turn", F.row_number().over(order)).join(real, ["kind", "fresh"], "left")
                  .withColumn("bad", (F.col("turn") > 1) | F.col("real").isNotNull()))
        if judged.where("bad").isEmpty():
            return tried.where("attempt > 0").select("kind", "plain", "attempt") if clashed else None
        clashed, following = True, F.col("attempt") + F.col("bad").cast("int")
        tried = stored(judged.select("kind", "plain", following.alias("attempt"), "fresh", "bad")
                       .withColumn("fresh", F.when(F.col("bad"), fresh(F.col("attempt"))).otherwise(F.col("fresh")))
                       .drop("bad"), "stand-ins")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data and secrets in whole texts by stand-ins that look alike.

    Found are e-mail and network addresses, phone, identity, card and account numbers, keys and
    tokens, and names after a form of address; such a name is then replaced wherever else it stands in
    the document as a capitalized word. Returns ``id_col``, the new ``text_col`` and
    ``n_replaced``; repeated rows come back as often as they came, and a null text stays null.

    A stand-in depends on ``key`` and the entity only, so an entity gets the same one in every
    document, in whatever case or spacing it is written. It keeps the type and format: separators,
    case, country code, a valid check digit, the script of a name and the gender of a given name. No
    two entities of a type share a stand-in, and none is real data of another document: entities
    whose stand-in is taken try others until all differ. Only those few are joined to the texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    parts = (rows.select("id", "version", F.explode(found).alias("entity"))
             .select("id", "version", F.explode(_parts(F.col("entity"))).alias("part")).select("id", "version", "part.*")
             .where("kind <> 'as is'").select("id", "version", "kind", "plain"))
    parts = stored(parts.distinct(), "entities")
    clashes = _settled(parts.select("kind", "plain").distinct(), key)
    tries: Callable[[Column], Column] = lambda part: F.lit(0)
    if clashes is not None:
        name = lambda kind, plain: F.concat_ws("|", kind, plain)
        by_doc = (parts.join(clashes, ["kind", "plain"]).groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"))
                  .agg(F.map_from_entries(F.collect_list(F.struct(name("kind", "plain"), "attempt"))).alias("tries")))
        rows = rows.join(by_doc, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("version") == F.col("in_version")), "left")
        tries = lambda part: F.coalesce(F.try_element_at("tries", name(part["kind"], part["plain"])), F.lit(0))

    people = F.filter(F.flatten(F.transform("found", _parts)), lambda p: p["kind"].rlike("^(?:given|surname)"))
    mention = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"),
                       F.array_join(F.sort_array(F.array_distinct(F.transform("people", lambda p: p["plain"])), asc=False), "|"),
                       F.lit(r")(?![\p{L}\p{N}])"))  # of two names that begin alike the longer comes first
    rows = (rows.withColumn("found", found).withColumn("people", people)
            .withColumn("pattern", F.when(F.size("people") > 0, mention).otherwise(F.lit(ENTITY)))
            .withColumn("found", F.when(F.size("people") > 0, F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
                        .otherwise(F.col("found"))))

    def parts_of(entity: Column) -> Column:
        known = F.get(F.filter("people", lambda p: p["plain"] == F.lower(entity)), F.lit(0))
        again = F.struct(known["kind"].alias("kind"), known["plain"].alias("plain"), entity.alias("shown"))
        return F.when(known.isNotNull(), F.array(again)).otherwise(_parts(entity))

    def rewritten(part: Column) -> Column:
        fresh = surrogate(part["kind"], part["plain"], tries(part), key)
        return F.when(part["kind"] == "as is", part["shown"]).otherwise(_laid_out(part["shown"], fresh, part["kind"]))

    new = F.transform("found", lambda e: F.array_join(F.transform(parts_of(e), rewritten), " "))
    pieces = F.zip_with(F.split("text", F.col("pattern"), -1), new, lambda gap, e: F.concat(gap, F.coalesce(e, F.lit(""))))
    return (rows
            .select(F.col("id").alias(id_col),
                    F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias(text_col),
                    F.coalesce(F.size("found"), F.lit(0)).alias("n_replaced")))
