r"""Personal data: detected entities are replaced by consistent surrogates.

Detected are e-mail addresses, international and national telephone numbers, national
identity numbers, IPv4 addresses, long digit runs such as card and account numbers, IBANs,
hexadecimal secrets, access keys, and the names after a form of address (``Mrs. Ada Lane``,
``Herr Braun``). The words of such a name are also replaced wherever else the same document
has them with a capital, so ``Ada Lane`` and ``Lane`` stay the same person.

A surrogate depends on a secret key and the entity alone, so one entity gets the same
surrogate in every document. It has the entity's type and format: digits stand for
digits, letters for letters of the same case, punctuation stays. A given name is replaced
by one of the same gender as far as the form of address tells it, in the same script;
family names are replaced word by word, so ``Mrs. Lane`` and ``Mr. Tom Lane`` still share
one. E-mail domains become reserved ones.

Surrogates are drawn again until none equals another one of its type or a detected
original, so distinct entities stay distinct.

A missing text stays missing. All columns and rows are kept; only the text changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import read, saved, spare_name

# Forms of address by the gender they tell.
MALE = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Mme", "Madame", "Госпожа")
NEUTRAL = ("Dr", "Prof")

# Given names that replace others, by gender and script.
GIVEN = {
    "latin": {
        "m": ["adam", "bruno", "carl", "david", "erik", "felix", "georg", "hugo", "ivan", "jonas", "karim", "leon"],
        "f": ["alma", "berta", "clara", "diana", "elena", "flora", "greta", "helena", "irma", "julia", "karla", "lena"],
    },
    "cyrillic": {
        "m": ["антон", "борис", "виктор", "глеб", "денис", "егор", "захар", "иван"],
        "f": ["алина", "белла", "вера", "галина", "дарья", "елена", "зоя", "ирина"],
    },
}
# Syllables that family names are made of.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "lu", "ma", "ne", "ri", "so", "tu", "va", "we", "ko", "la", "mi", "no"],
    "cyrillic": ["ба", "де", "фи", "го", "лу", "ма", "не", "ри", "со", "ту", "ва", "ве", "ко", "ла", "ми", "но"],
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"

# One word of a name, without the 's of a possessive. Possessive quantifiers keep long words from
# filling the stack, and an address is only looked for where a run of its signs begins.
WORD = r"\p{Lu}(?:\p{L}++|['-](?!s\b)(?=\p{L}))++"
TITLE = rf"\b(?:{'|'.join((*MALE, *FEMALE, *NEUTRAL))})\b\.?"
PATTERNS = {
    "email": r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "key": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,})\b",
    "hex": r"\b(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}\b",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "number": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    # with an area code in three digits, with a leading 0, in pairs after a leading 0, or with a leading 8
    "local": r"(?<![\w.,+-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|(?:\(0\d{1,4}\) ?|0\d{1,4}[ ./-])(?:\d{3,4}[ .-]?\d{3,5}|\d{5,8})"
    r"|0\d(?:[ .-]\d{2}){4}|0\d{9,10}|8[ -]?\(?\d{3}\)?[ -]\d{3}[ -]\d{2}[ -]?\d{2}|[6-9]\d{2} (?:\d{3} \d{3}|\d{2} \d{2} \d{2}))(?![\w]|[.,-]\d)",
    # in groups of 3-2-4 or 3-3-3-2 digits, or digits with check letters
    "identity": r"(?<![\w.,+-])(?:\d{3}-\d{2}-\d{4}|\d{3} \d{2} \d{4}|\d{3}-\d{3}-\d{3}[ -]\d{2}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]"
    r"|\d{8}-?[A-Z]|[XYZ]-?\d{7}-?[A-Z])(?![\w]|[.,-]\d)",
    "name": rf"{TITLE} {WORD}(?: (?!{TITLE}){WORD})?",
}
ANY = "|".join(PATTERNS.values())
# Every pattern needs one of these; most texts have none and are not searched further.
HINT = rf"[@\d]|gh[pousr]_|sk-|{TITLE} "


def find_private(text: Column) -> Column:
    """The detected strings of a text, in order."""
    none = F.array().cast("array<string>")
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), 0)).otherwise(none)


def name_parts(matches: Column) -> Column:
    """The words of the names among detected strings, as parts with a kind."""
    names = F.filter(matches, lambda m: m.rlike(f"^{TITLE} "))
    return F.array_distinct(F.filter(F.flatten(F.transform(names, lambda m: entity_parts(m))), lambda p: p["kind"].isNotNull()))


def with_names(names: Column) -> Column:
    """The pattern of a document: all entities, and the words of its ``names`` on their own."""
    words = F.flatten(F.transform(names, lambda p: F.array(p["plain"], F.upper(p["plain"]), F.initcap(p["plain"]))))
    # longer words come before their beginnings
    either = F.array_join(F.sort_array(F.array_distinct(words), asc=False), "|")
    bare = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(names) > 0, bare).otherwise(F.lit(ANY))


def bare_kind(match: Column, names: Column) -> Column:
    """The kind of a name's word on its own, by its first mention in ``names``; empty for all else."""
    same = F.filter(names, lambda p: p["entity"] == F.lower(match))
    return F.coalesce(F.get(same, 0)["kind"], F.lit(""))


def entity_parts(match: Column, bare: Column | None = None) -> Column:
    """The parts of a detected string that are replaced: an array of (plain, kind, entity).

    Names have a part for each word, everything else has one. ``entity`` is what all
    spellings share; parts without a kind, the forms of address, stay as they are. ``bare``
    is the kind of a name's word on its own, else empty.
    """

    def part(plain: Column, kind: Column) -> Column:
        return F.struct(plain.alias("plain"), kind.alias("kind"), F.lower(plain).alias("entity"))

    pieces = F.split(match, " ")
    title = F.replace(pieces[0], F.lit("."), F.lit(""))
    given = F.when(title.isin(*MALE), "given-m").when(title.isin(*FEMALE), "given-f").otherwise("given")
    of_name = lambda w, i: part(w, F.when(i == F.size(pieces) - 1, "family").when(i > 0, given))
    kind = F.lit("number")
    for name in reversed([k for k in PATTERNS if k not in ("name", "number")]):
        kind = F.when(match.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    kind = kind if bare is None else F.when(bare != "", bare).otherwise(kind)
    return F.when(match.rlike(f"^{TITLE} "), F.transform(pieces, of_name)).otherwise(F.array(part(match, kind)))


def surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """The lower-case surrogate of an entity at its ``attempt``-th draw, from 0."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, entity, F.lit(str(attempt)))
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("\x1f")), 256))
    # as an element of an array, the key stream is computed once and not for every letter
    return F.transform(F.array(stream), lambda drawn: _from_stream(drawn, kind, entity, attempt))[0]


def _from_stream(stream: Column, kind: Column, entity: Column, attempt: int) -> Column:

    def number(at: Column | int) -> Column:
        """The ``at``-th number below 256 of the key stream, which repeats after 64."""
        place = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(64)) * 2 + 1
        return F.conv(stream.substr(place, F.lit(2)), 16, 10).cast("int")

    def pick(options: list[str], at: int) -> Column:
        return F.get(F.array(*map(F.lit, options)), F.pmod(number(at), F.lit(len(options))))

    def shaped(text: Column, letters: str = LETTERS) -> Column:
        """``text`` with a drawn digit for each digit and a drawn letter for each letter."""

        def sign(c: Column, i: Column) -> Column:
            letter = F.lit(letters).substr(F.pmod(number(i), F.lit(len(letters))) + 1, F.lit(1))
            return F.when(c.between("0", "9"), F.pmod(number(i), F.lit(10)).cast("string")).when(c.rlike(r"\p{L}"), letter).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), sign), "")

    def keeping(prefix: str) -> Column:
        """Shaped, but for what ``prefix`` matches at the start."""
        kept = F.regexp_extract(entity, f"^{prefix}", 0)
        return F.concat(kept, shaped(entity.substr(F.length(kept) + 1, F.length(entity))))

    def family(script: str, length: int) -> Column:
        return F.concat(*(pick(SYLLABLES[script], i) for i in range(length)))

    def given(script: str) -> Column:
        men, women = GIVEN[script]["m"], GIVEN[script]["f"]
        name = F.when(kind == "given-m", pick(men, 40)).when(kind == "given-f", pick(women, 40)).otherwise(pick(men + women, 40))
        return name if attempt == 0 else F.concat(name, F.lit("-"), family(script, 1 + attempt))

    def scripted(make) -> Column:
        return F.when(entity.rlike(r"\p{IsCyrillic}"), make("cyrillic")).otherwise(make("latin"))

    # what runs out of short forms gets longer with every draw
    more = shaped(F.lit("a" * 4 * attempt))
    octets = F.array_join(F.array(*((F.pmod(number(i), F.lit(254)) + 1).cast("string") for i in range(4))), ".")
    return (
        F.when(kind == "email", F.concat(shaped(F.substring_index(entity, "@", 1)), more, F.lit("@mail.example.org")))
        .when(kind == "ip", octets)
        .when(kind == "hex", shaped(entity, "abcdef"))
        .when(kind == "key", keeping("(?:akia|gh[pousr]_|sk-)"))
        .when(kind == "iban", keeping("[a-z]{2}"))
        .when(kind == "phone", keeping(r"\+\d{1,3}(?=[ .(-])"))
        .when(kind == "local", keeping(r"\(?[018]"))
        .when(kind == "family", scripted(lambda script: family(script, 4 + attempt)))
        .when(F.startswith(kind, F.lit("given")), scripted(given))
        .otherwise(shaped(entity))
    )


def assign_surrogates(entities: DataFrame, key: str, draws: int = 40) -> DataFrame:
    """Distinct surrogates for the distinct (kind, entity) rows of ``entities``.

    Of the entities that draw the same surrogate the smallest keeps it; the others draw
    again, as do those whose surrogate is an entity itself or already given.
    """
    taken = entities.select("kind", F.col("entity").alias("surrogate"))
    todo, done = entities, None
    for attempt in range(draws):
        drawn = todo.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, attempt))
        free = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("holder")).join(taken, ["kind", "surrogate"], "left_anti")
        judged = saved(drawn.join(free, ["kind", "surrogate"], "left"), "surrogates")
        holds = F.col("entity").eqNullSafe(F.col("holder"))
        settled = judged.where(holds).select("kind", "entity", "surrogate")
        done = settled if done is None else done.union(settled)
        taken = taken.union(settled.select("kind", "surrogate"))
        todo = judged.where(~holds).select("kind", "entity")
        if todo.isEmpty():
            return done
    raise RuntimeError(f"some entities have no surrogate after {draws} draws")


def _cased(text: Column, like: Column) -> Column:
    """``text``, which is lower-case, in capitals or with a first capital as in ``like``."""
    capital = F.concat(F.upper(text.substr(1, 1)), text.substr(F.lit(2), F.length(text)))
    first = like.substr(1, 1)
    return F.when((like == F.upper(like)) & (like != F.lower(like)), F.upper(text)).when(first != F.lower(first), capital).otherwise(text)


def _replacements(matches: DataFrame, key: str) -> DataFrame:
    """The replacement of every distinct detected string: (match, bare, replacement)."""
    parts = matches.select("match", "bare", F.posexplode(entity_parts(F.col("match"), F.col("bare"))).alias("at", "part"))
    parts = parts.select("match", "bare", "at", "part.*")
    entities = saved(parts.where("kind IS NOT NULL").select("kind", "entity").distinct(), "entities")
    known = parts.join(assign_surrogates(entities, key), ["kind", "entity"], "left")
    told = F.coalesce(_cased(F.col("surrogate"), F.col("plain")), "plain")
    joined = known.groupBy("match", "bare").agg(F.sort_array(F.collect_list(F.struct("at", told.alias("text")))).alias("parts"))
    return joined.select("match", "bare", F.array_join("parts.text", " ").alias("replacement"))


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity replaced in ``text``.

    Only documents with an entity are shuffled; the others pass straight through.
    """
    found, row, new, names, pattern = (spare_name(docs, n) for n in ("found_", "row_", "new_", "names_", "pattern_"))
    searched = docs.withColumn(found, F.coalesce(find_private(F.col("text")), F.array().cast("array<string>")))
    clean = searched.where(F.size(found) == 0).drop(found)
    dirty = searched.where(F.size(found) > 0).withColumn(names, name_parts(F.col(found))).withColumn(pattern, with_names(F.col(names)))
    again = F.when(F.size(names) > 0, F.regexp_extract_all("text", F.col(pattern), F.lit(0))).otherwise(F.col(found))
    # written once, so that the row numbers hold for good
    affected = saved(dirty.withColumn(found, again).withColumn(row, F.monotonically_increasing_id()), "private")
    places = affected.select(F.col(row).alias("row"), names, F.posexplode(found).alias("at", "match"))
    places = places.select("row", "at", "match", bare_kind(F.col("match"), F.col(names)).alias("bare"))
    known = _replacements(places.select("match", "bare").distinct(), key)
    by_row = (
        places.join(known, ["match", "bare"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("at", "replacement"))).alias(new))
        .withColumnRenamed("row", row)
    )
    gaps = F.split("text", F.col(pattern))
    text = F.array_join(
        F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col(new)["replacement"], i), F.lit("")))), ""
    )
    return clean.union(affected.join(by_row, row).withColumn("text", text).select(docs.columns))


def documents_without_private_data(spark: SparkSession, folder: str, key: str = "tablecraft") -> DataFrame:
    """The documents of ``folder`` with surrogates for all personal data."""
    return replace_private(read(spark, folder, "documents"), key)
