"""Due diligence: the businesses of a person, contacts that companies share, and tax regimes that the records rule out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import WHITESPACE, blank_to_null, digits_only, prep_field, strip_field, strip_ws, to_long
from cadastra.session import stored

# Legal natures that a simplified regime rules out (joint-stock companies), and the only one a micro-entrepreneur can have.
JOINT_STOCK = (2046, 2054)
SOLE_TRADER = 2135

ADDRESS = ("municipio", "tipo_logradouro", "logradouro", "numero", "complemento")


def single_spaced(c: Column) -> Column:
    return strip_ws(F.regexp_replace(c, f"[{WHITESPACE}]+", " "))


def with_company_count(rows: DataFrame, keys: list[str], shared_only: bool = False) -> DataFrame:
    """Add `empresas`, the number of rows with the same keys; rows are distinct by keys and company.

    Only keys with two rows or more are joined. Both sides are stored first, so that a key with very many
    companies can be split in the join.
    """
    rows = stored(rows, "empresas")
    counts = stored(rows.groupBy(*keys).agg(F.count("*").alias("empresas")).where("empresas > 1"), "contagem")
    return rows.join(counts, keys, "inner" if shared_only else "left").withColumn("empresas", F.coalesce("empresas", F.lit(1).cast("long")))


def person_businesses(empresa: DataFrame, socio: DataFrame) -> DataFrame:
    """Every company of a person, as sole trader or partner. A person is a name and the six published digits of the id."""
    pid = F.col("cnpj_cpf_socio")
    owner = empresa.select(F.col("razao_social").alias("nome"), F.substring("cpf_extraido", 4, 6).alias("digitos"), "cnpj_basico",
                           F.lit(True).alias("titular"), F.lit(False).alias("socio"))
    partner = socio.where("identificador_socio = 2").select(
        F.col("nome_socio").alias("nome"), F.when(F.length(pid) == 11, F.substring(pid, 4, 6)).when(F.length(pid) == 6, pid).alias("digitos"),
        "cnpj_basico", F.lit(False).alias("titular"), F.lit(True).alias("socio"))
    rows = owner.unionByName(partner).withColumn("nome", single_spaced(F.upper("nome")))
    rows = rows.where((F.col("nome") != "") & (F.col("digitos") != "000000") & F.col("cnpj_basico").isNotNull())
    each = rows.groupBy("nome", "digitos", "cnpj_basico").agg(F.max("titular").alias("titular"), F.max("socio").alias("socio"))
    return with_company_count(each, ["nome", "digitos"]).select("nome", "digitos", "cnpj_basico", "titular", "socio", "empresas")


def shared_contacts(lines: DataFrame) -> DataFrame:
    """Phones, e-mails and addresses that at least two companies use, one row per contact and company.

    Reads raw establishment lines, because the cleaned table has no contacts.
    """
    fields = (*ADDRESS, "ddd_1", "telefone_1", "ddd_2", "telefone_2", "correio_eletronico")
    p = lines.select(to_long(strip_field(F.col("cnpj_basico"))).alias("cnpj_basico"), *[prep_field(F.col(f)).alias(f) for f in fields])

    def phone(i: int) -> Column:
        return F.concat(blank_to_null(digits_only(F.col(f"ddd_{i}"))), blank_to_null(digits_only(F.col(f"telefone_{i}"))))

    address = single_spaced(F.upper(F.concat_ws("|", *[F.coalesce(F.col(f), F.lit("")) for f in ADDRESS])))
    placed = F.col("municipio").isNotNull() & F.col("logradouro").isNotNull() & F.col("numero").rlike("[0-9]")
    contacts = {"telefone": (phone(1), phone(2)), "email": (F.when(F.contains("correio_eletronico", F.lit("@")), F.lower("correio_eletronico")),),
                "endereco": (F.when(placed, address),)}
    every = F.array(*[F.struct(F.lit(kind).alias("tipo"), value.alias("contato")) for kind, values in contacts.items() for value in values])
    used = p.where("cnpj_basico IS NOT NULL").select("cnpj_basico", F.inline(every)).where("contato IS NOT NULL").distinct()
    return with_company_count(used, ["tipo", "contato"], shared_only=True).select("tipo", "contato", "cnpj_basico", "empresas")


def regime_conflicts(regimes: DataFrame, empresa: DataFrame, est: DataFrame, socio: DataFrame) -> DataFrame:
    """Companies active in a simplified regime that their own records rule out, one row per conflict.

    Each table is first reduced to its distinct conflicts, so roots with very many lines count once.
    """
    def when(cond: Column, regime: str, conflict: str) -> Column:
        return F.when(cond, F.struct(F.lit(regime).alias("regime"), F.lit(conflict).alias("conflito")))

    def found(df: DataFrame, *conflicts: Column) -> DataFrame:
        return df.select("cnpj_basico", F.explode(F.array_compact(F.array(*conflicts))).alias("c")).select("cnpj_basico", "c.*").distinct()

    nature, number = F.col("natureza_juridica"), F.col("cnpj_completo")
    open_ = est.where("codigo_situacao IS NULL OR codigo_situacao != 8").groupBy("cnpj_basico").agg(F.min(number).alias("a"), F.max(number).alias("b"))
    conflicts = found(empresa, when(nature.isin(*JOINT_STOCK), "simples", "sociedade anônima"), when(nature != SOLE_TRADER, "mei", "outra natureza jurídica")) \
        .unionByName(found(socio, when(F.col("identificador_socio") == 1, "simples", "sócio pessoa jurídica"), when(F.lit(True), "mei", "tem sócio"))) \
        .unionByName(found(open_, when(F.col("a") < F.col("b"), "mei", "mais de um estabelecimento")))
    active = F.array_compact(F.array(F.when(F.col("situacao_simples") == "Ativo", F.lit("simples")), F.when(F.col("situacao_mei") == "Ativo", F.lit("mei"))))
    return conflicts.join(regimes.select("cnpj_basico", F.explode(active).alias("regime")).distinct(), ["cnpj_basico", "regime"], "left_semi")
