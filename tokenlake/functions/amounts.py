"""Exact uint256 amounts as decimal text, with Spark built-in expressions.

On-chain amounts are unsigned 256-bit integers written as ``0x`` hex. They
need up to 78 decimal digits, more than ``DecimalType`` holds (38), so they
are kept as text:

* ``raw_amount`` is the integer in base 10 without leading zeros.
* ``value`` is ``raw_amount / 10**decimals`` written exactly, with no exponent,
  no trailing fraction zeros and at least one fraction digit (``0`` -> ``0.0``).

Decoding has two paths, both pure Spark SQL so they stay JVM-side:

* below 2**120 (30 hex digits) two 15-digit ``conv`` results are combined as
  ``high * 2**60 + low`` in ``decimal(38,0)``, which is exact and codegen'd;
* above it the hex digits are folded into nine base-10**9 limbs with nested
  ``aggregate`` calls. Only the rare huge values take this slower path.

Sums of amounts (volumes, net flows) split each amount into thirteen
base-10**6 limbs, sum every limb as a ``bigint`` (exact for up to 9.2e12
rows per group) and normalise the carries afterwards, so no digit is lost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_HEX_DIGITS = 64

# Thirteen base-10**6 limbs cover 78 digits, enough for 2**256 - 1.
SUM_LIMBS = 13
SUM_LIMB_DIGITS = 6
SUM_LIMB_BASE = 10**SUM_LIMB_DIGITS
_PADDED_DIGITS = SUM_LIMBS * SUM_LIMB_DIGITS


def amount_reject_reason(col: str) -> Column:
    """Why a hex amount cannot be decoded, or null when it can.

    The first that applies of ``empty`` (null, '' or just '0x'), ``not_hex``
    (no '0x' prefix or a non-hex character) and ``too_long`` (more than 64
    digits). Upper-case digits and leading zeros are fine.
    """
    return F.expr(
        f"""CASE
          WHEN {col} IS NULL OR {col} = '' OR {col} = '0x' THEN 'empty'
          WHEN NOT startswith({col}, '0x') OR substr({col}, 3) RLIKE '[^0-9a-fA-F]' THEN 'not_hex'
          WHEN length({col}) > {MAX_HEX_DIGITS + 2} THEN 'too_long'
        END"""
    )


def _fast_hex_to_dec(h: str) -> str:
    # h: lower-case hex digits without leading zeros, at most 30 of them.
    return (
        f"cast(cast(conv(substr(lpad({h}, 30, '0'), 1, 15), 16, 10) AS decimal(38,0)) * 1152921504606846976"
        f" + cast(conv(substr(lpad({h}, 30, '0'), 16, 15), 16, 10) AS decimal(38,0)) AS string)"
    )


def _limb_hex_to_dec(h: str) -> str:
    # Ten 7-digit hex pieces (28 bits each), most significant first, folded
    # into nine little-endian base-10**9 limbs: limbs = limbs * 2**28 + piece.
    pieces = (
        f"transform(sequence(0, 9), i -> cast(conv(substr(lpad({h}, 70, '0'), i * 7 + 1, 7), 16, 10) AS bigint))"
    )
    step = (
        "(acc, p) -> aggregate(sequence(0, 8),"
        " named_struct('o', cast(array() AS array<bigint>), 'c', p),"
        " (st, j) -> named_struct("
        "'o', concat(st.o, array((acc[j] * 268435456 + st.c) % 1000000000)),"
        " 'c', (acc[j] * 268435456 + st.c) div 1000000000),"
        " st -> st.o)"
    )
    limbs = f"aggregate({pieces}, array_repeat(cast(0 AS bigint), 9), {step})"
    text = f"array_join(transform(reverse({limbs}), x -> lpad(cast(x AS string), 9, '0')), '')"
    return f"regexp_replace({text}, '^0+(?=.)', '')"


def hex_to_decimal_text(col: str) -> Column:
    """Exact base-10 text of a valid hex amount; null when it is invalid."""
    h = f"regexp_replace(lower(substr({col}, 3)), '^0+', '')"
    return F.expr(
        f"""CASE
          WHEN NOT coalesce({col} RLIKE '^0x[0-9a-fA-F]' AND NOT substr({col}, 3) RLIKE '[^0-9a-fA-F]' AND length({col}) <= {MAX_HEX_DIGITS + 2}, false) THEN NULL
          WHEN {h} = '' THEN '0'
          WHEN length({h}) <= 30 THEN {_fast_hex_to_dec(h)}
          ELSE {_limb_hex_to_dec(h)}
        END"""
    )


def scale_decimal_text(raw_col: str, decimals: int | str = 18) -> Column:
    """Place the decimal point ``decimals`` digits from the right of ``raw_col``.

    ``decimals`` is an int or the name of an int column. ``lpad`` truncates
    longer strings, hence the ``greatest``.
    """
    d = str(decimals)
    padded = f"lpad({raw_col}, greatest(length({raw_col}), {d} + 1), '0')"
    frac = f"regexp_replace(substr({padded}, length({padded}) - {d} + 1, {d}), '0+$', '')"
    return F.expr(
        f"""CASE WHEN {raw_col} IS NULL THEN NULL ELSE
          concat(substr({padded}, 1, length({padded}) - {d}), '.',
                 CASE WHEN {frac} = '' THEN '0' ELSE {frac} END) END"""
    )


def sum_limb_exprs(raw_col: str, sign: str = "1") -> list[Column]:
    """Thirteen base-10**6 limbs of a decimal text, least significant first,
    each multiplied by ``sign`` (an SQL expression giving 1, -1 or 0)."""
    padded = f"lpad({raw_col}, {_PADDED_DIGITS}, '0')"
    out = []
    for i in range(SUM_LIMBS):
        start = _PADDED_DIGITS - SUM_LIMB_DIGITS * (i + 1) + 1
        out.append(F.expr(f"cast(substr({padded}, {start}, {SUM_LIMB_DIGITS}) AS bigint) * ({sign})"))
    return out


def _normalise(arr: str) -> str:
    # Carry-propagate limb sums (possibly negative) into digits 0..B-1 and a
    # signed top carry.
    b = SUM_LIMB_BASE
    return (
        f"aggregate({arr}, named_struct('o', cast(array() AS array<bigint>), 'c', cast(0 AS bigint)),"
        f" (st, x) -> named_struct('o', concat(st.o, array(pmod(x + st.c, {b}))),"
        f" 'c', (x + st.c - pmod(x + st.c, {b})) div {b}))"
    )


def _limbs_text(norm: str) -> str:
    digits = f"array_join(transform(reverse({norm}.o), x -> lpad(cast(x AS string), {SUM_LIMB_DIGITS}, '0')), '')"
    return f"regexp_replace(concat(cast({norm}.c AS string), {digits}), '^0+(?=.)', '')"


def limb_sums_to_text(sum_cols: list[str]) -> Column:
    """Exact signed base-10 text from per-limb sums ('-' before negatives)."""
    arr = f"array({', '.join(sum_cols)})"
    neg = f"array({', '.join('-' + c for c in sum_cols)})"
    pos_norm = _normalise(arr)
    return F.expr(
        f"""CASE WHEN {pos_norm}.c < 0 THEN concat('-', {_limbs_text(_normalise(neg))})
             ELSE {_limbs_text(pos_norm)} END"""
    )
