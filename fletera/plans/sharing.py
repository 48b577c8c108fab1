"""Publish extracts without the staff's personal data.

Replacements are computed from a secret key, so they need no table of names,
no join and no agreement between tasks, and a later run gives known values the
same replacements.  The key lies in a folder of its own; keep that folder from
the readers of the published table.
"""

from __future__ import annotations

import secrets
from functools import lru_cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fletera.sources.extract import EXTRACT_SCHEMA

ROLES = ["CHOFER", "MECANICO"]
TEXTS = ["NOMBRE", "APELLIDO", "DIRECCION", "MAIL"]
# Numbers are split in two parts, each below its limit; together they fill the column's type.
NUMBERS = {"NRO_LEGAJO": (2**32, 2**31), "DNI": (10**9, 10**9), "TELEFONO": (2**16, 2**15)}
ROUNDS = 4


def secret_key(spark: SparkSession, folder: str) -> str:
    """The secret key stored in ``folder``; the first run makes it."""
    try:
        return spark.read.text(folder).first()["value"]
    except AnalysisException:
        made = spark.createDataFrame([(secrets.token_hex(32),)], "value string")
        made.coalesce(1).write.mode("errorifexists").text(folder)
        return spark.read.text(folder).first()["value"]


def _digest(key: str, *parts: Column | str) -> Column:
    """A hash that only holders of the key can compute."""
    parts = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.concat_ws("|", F.lit(key), *parts, F.lit(key)), 256)


def replaced_text(value: Column, key: str, kind: str) -> Column:
    """64 hexadecimal digits for each text; null stays null."""
    return F.when(value.isNotNull(), _digest(key, kind, value))


@lru_cache(1 << 16)
def _replaced(whole: int, key: str, kind: str) -> int:
    """Another number of the other sign.

    The two parts of a number are shifted in turn by a keyed hash of the other
    part.  Each step can be undone, so no two numbers meet.
    """
    above, below = NUMBERS[kind]

    def shift(side: str, turn: int, other: int) -> int:
        return int(sha256("|".join([key, kind, side, str(turn), str(other), key]).encode()).hexdigest()[:15], 16)

    high, low = divmod(-1 - whole if whole < 0 else whole, below)
    for turn in range(ROUNDS):
        high = (high + shift("high", turn, low)) % above
        low = (low + shift("low", turn, high)) % below
    mixed = high * below + low
    return mixed if whole < 0 else -1 - mixed


def replaced_number(value: Column, key: str, kind: str) -> Column:
    """Another number for each number, never the same for two; null stays null.

    The sign changes, so where all originals have one sign, no replacement is
    an original.  A task works out a number that repeats only once, as staff fill many rows.
    """

    @F.arrow_udf("long")
    def replace(numbers: pa.Array) -> pa.Array:
        found = numbers.dictionary_encode()
        new = pa.array([_replaced(n, key, kind) for n in found.dictionary.to_pylist()], pa.int64())
        return new.take(found.indices)

    return replace(value.cast("long"))


def without_personal_data(extracts: dict[str, DataFrame], key: str) -> DataFrame:
    """All rows of the named extracts, with the staff's numbers, names, addresses, phones and mails replaced.

    Equal values of one kind get equal replacements in every extract and for
    drivers and mechanics alike, so people can still be told apart and
    followed.  Births move to the start of their year, which keeps ages as the
    reports count them.  All else stays as it is, repeated rows included.
    """
    new = {}
    for role in ROLES:
        new |= {f"{role}_{kind}": replaced_text(F.col(f"{role}_{kind}"), key, kind) for kind in TEXTS}
        new |= {f"{role}_{kind}": replaced_number(F.col(f"{role}_{kind}"), key, kind) for kind in NUMBERS}
        born = f"{role}_FECHA_NAC"
        new[born] = F.when(F.col(born).isNotNull(), F.make_timestamp_ntz(F.year(born), *map(F.lit, (1, 1, 0, 0, 0))))
    columns = [new.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields]
    return reduce(DataFrame.unionByName, [m.select(F.lit(name).alias("lote"), *columns) for name, m in extracts.items()])
