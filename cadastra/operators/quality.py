"""Data-quality jobs: schema validation, business rules, identifier audits and repair.

Every rule set is a projection that adds an `erros` array of 'campo:tipo'
strings (or the name of the first failing rule), so validation runs in one
narrow stage at scan speed and never calls Python per row. NULL passes a rule
on an optional field; required fields report `missing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions import rules as R
from cadastra.functions.ids import cnpj_valid, cpf_valid
from cadastra.functions.text import (
    digits_only,
    is_all_digits,
    one_repeated_char,
    pad_cut,
    strip_field,
    strip_ws,
)
from cadastra.operators.cleanse import parse_capital
from cadastra.specs import STATE_NUMBERS, STATES

_STATES_AND_FOREIGN = (*STATES, "EX")


def _col(name: str) -> Column:
    return F.col(name)


def _with_errors(df: DataFrame, key: list[str], checks: list[Column], distinct: bool = False) -> DataFrame:
    errs = R.errors_array(checks)
    if distinct:
        errs = F.array_distinct(errs)
    return df.select(*key, (F.size(errs) == 0).alias("valido"), errs.alias("erros"))


# ------------------------------------------------------------------ schemas


def empresa_errors(prefix: str = "") -> Column:
    """Company schema rules; the capital-versus-size rule runs only when all others pass.

    Columns are read as `<prefix><name>`, so the same rules check repaired copies.
    """
    def c(name):
        return F.col(prefix + name)

    stripped = F.length(strip_ws(c("razao_social")))
    checks = [
        R.required(c("cnpj_basico"), "cnpj_basico"),
        *R.in_range(c("cnpj_basico"), "cnpj_basico", 10_000_000, 99_999_999),
        R.required(c("razao_social"), "razao_social"),
        R.fail(stripped < 3, "razao_social", R.TOO_SHORT),
        R.fail(stripped > 500, "razao_social", R.TOO_LONG),
        *R.in_range(c("natureza_juridica"), "natureza_juridica", 1, 9999),
        *R.in_range(c("qualificacao_responsavel"), "qualificacao_responsavel", 1, 99),
        *R.in_range(c("capital_social"), "capital_social", 0, None),
        *R.in_range(c("porte_empresa"), "porte_empresa", 1, 5),
        R.fail(F.length(c("ente_federativo_responsavel")) > 100, "ente_federativo_responsavel", R.TOO_LONG),
    ]
    business = R.fail((c("porte_empresa") == 1) & (c("capital_social") > 1_000_000), "capital_social", R.VALUE_ERROR)
    base = R.errors_array(checks)
    return F.when(F.size(base) == 0, R.errors_array([business])).otherwise(base)


def validate_empresa(empresa: DataFrame, keep: tuple[str, ...] = ("cnpj_basico",)) -> DataFrame:
    errs = empresa_errors()
    return empresa.select(*keep, (F.size(errs) == 0).alias("valido"), errs.alias("erros"))


def socio_errors(prefix: str = "") -> Column:
    """Partner schema rules over the columns `<prefix><name>`."""
    def c(name):
        return F.col(prefix + name)

    pid, rep = c("cnpj_cpf_socio"), c("representante_legal")
    checks = [
        R.required(c("cnpj_basico"), "cnpj_basico"),
        R.fail(~F.length(pid).isin(11, 14), "cnpj_cpf_socio", R.VALUE_ERROR),
    ]
    for name in ("nome_socio", "nome_representante"):
        checks.append(R.fail(F.length(c(name)) < 3, name, R.TOO_SHORT))
        checks.append(R.fail(is_all_digits(c(name)), name, R.VALUE_ERROR))
    checks.append(R.fail(~rep.rlike(r"^[0-9]{11}$") | one_repeated_char(rep), "representante_legal", R.VALUE_ERROR))
    return R.errors_array(checks)


def validate_socio(socio: DataFrame) -> DataFrame:
    return socio.withColumn("erros", socio_errors()).select("cnpj_basico", (F.size("erros") == 0).alias("valido"), "erros")


def simples_errors(prefix: str = "") -> Column:
    """Tax-regime schema rules over the columns `<prefix><name>`."""
    checks = [R.required(F.col(prefix + "cnpj_basico"), "cnpj_basico")]
    for opt in ("opcao_simples", "opcao_mei"):
        checks.append(R.fail(~F.col(prefix + opt).isin("S", "N"), opt, R.VALUE_ERROR))
    return R.errors_array(checks)


def validate_simples(simples: DataFrame) -> DataFrame:
    return simples.withColumn("erros", simples_errors()).select("cnpj_basico", (F.size("erros") == 0).alias("valido"), "erros")


TYPED_EST_FIELDS = ("matriz_filial", "situacao_cadastral", "motivo_situacao_cadastral",
                    "cnae_fiscal_principal", "municipio")


def line_value(name: str) -> Column:
    """A raw field as it is validated: stripped, NULL if it says that there is no value."""
    s = strip_field(F.col(name))
    return F.when(~s.isin("", "NULL", "null"), s)


def line_type_errors(prefix: str = "") -> Column:
    """Rules for raw establishment lines: root present, integer fields parse (32-bit; 64-bit root)."""
    root = line_value(prefix + "cnpj_basico")
    integer = r"^[+-]?[0-9]+$"
    checks = [
        R.required(root, "cnpj_basico"),
        R.fail(root.isNotNull() & (~root.rlike(integer) | root.try_cast("bigint").isNull()),
               "cnpj_basico", R.INT_PARSING),
    ]
    for f in TYPED_EST_FIELDS:
        v = line_value(prefix + f)
        checks.append(R.fail(v.isNotNull() & (~v.rlike(integer) | v.try_cast("int").isNull()), f, R.INT_PARSING))
    return R.errors_array(checks)


def validate_estabelecimento_types(lines: DataFrame) -> DataFrame:
    """Raw establishment lines with what is wrong with their types."""
    errs = line_type_errors()
    return lines.select(line_value("cnpj_basico").alias("cnpj_basico_txt"), (F.size(errs) == 0).alias("valido"), errs.alias("erros"))


def validate_panel(joined: DataFrame) -> DataFrame:
    """The panel schema on the unlabelled join (options as stored, status type 0 fails)."""
    checks = [
        *R.in_range(_col("cnpj_basico"), "cnpj_basico", 10_000_000, 99_999_999),
        *R.in_range(_col("matriz_filial"), "matriz_filial", 1, 2),
        *R.in_range(_col("codigo_situacao"), "codigo_situacao", 1, 8),
        *R.in_range(_col("tipo_situacao_cadastral"), "tipo_situacao_cadastral", 1, 3),
        *R.in_range(_col("natureza_juridica"), "natureza_juridica", 1, 9999),
        *R.in_range(_col("porte_empresa"), "porte_empresa", 1, 5),
        R.fail(~_col("sigla_uf").isin(*STATES), "sigla_uf", R.VALUE_ERROR),
        R.fail(~_col("opcao_simples").isin("S", "N"), "opcao_simples", R.VALUE_ERROR),
        R.fail(~_col("opcao_mei").isin("S", "N"), "opcao_mei", R.VALUE_ERROR),
    ]
    return _with_errors(joined, ["cnpj_basico"], checks)


# ---------------------------------------------------------------- lookups


def validate_cnae_lookup(cnae: DataFrame) -> DataFrame:
    checks = [
        R.fail(~_col("id_secao").rlike(r"^[A-U]$") | _col("id_secao").isNull(), "id_secao", R.VALUE_ERROR),
        R.fail(~_col("id_divisao").between(1, 99) | _col("id_divisao").isNull(), "id_divisao", R.VALUE_ERROR),
        R.fail(~_col("id_grupo").between(10, 999) | _col("id_grupo").isNull(), "id_grupo", R.VALUE_ERROR),
        R.fail(~_col("id_classe").between(1000, 9999) | _col("id_classe").isNull(), "id_classe", R.VALUE_ERROR),
        R.fail(~_col("id_subclasse").between(100_000, 9_999_999) | _col("id_subclasse").isNull(),
               "id_subclasse", R.VALUE_ERROR),
        R.fail(~F.startswith(_col("id_classe").cast("string"), _col("id_grupo").cast("string")),
               "id_classe", R.VALUE_ERROR),
        R.fail(~F.startswith(_col("id_subclasse").cast("string"), _col("id_classe").cast("string")),
               "id_subclasse", R.VALUE_ERROR),
    ]
    for d in ("desc_secao", "desc_divisao", "desc_grupo", "desc_classe", "desc_subclasse"):
        checks.append(R.required(_col(d), d))
        checks.append(R.fail(F.length(strip_ws(_col(d))) < 3, d, R.TOO_SHORT))
    return _with_errors(cnae, ["id_subclasse"], checks, distinct=True)


def validate_municipio_lookup(municipio: DataFrame) -> DataFrame:
    pairs = F.create_map(*[x for k, v in STATE_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    uf_known = _col("uf").isin(*STATE_NUMBERS.keys())
    sigla_known = _col("sigla_uf").isin(*STATES)
    checks = [
        R.fail(~_col("codigo").between(1_000_000, 9_999_999) | _col("codigo").isNull(), "codigo", R.VALUE_ERROR),
        R.fail(_col("nome").isNull() | (F.length(strip_ws(_col("nome"))) < 2), "nome", R.TOO_SHORT),
        R.fail(~F.coalesce(uf_known, F.lit(False)), "uf", R.VALUE_ERROR),
        R.fail(~F.coalesce(sigla_known, F.lit(False)), "sigla_uf", R.VALUE_ERROR),
        R.fail(uf_known & sigla_known & (F.try_element_at(pairs, _col("uf")) != _col("sigla_uf")),
               "sigla_uf", R.VALUE_ERROR),
    ]
    return _with_errors(municipio, ["codigo"], checks, distinct=True)


def validate_code_lookup(df: DataFrame, table: str) -> DataFrame:
    code, text = _col("codigo"), _col("descricao")
    stripped = F.coalesce(F.length(strip_ws(text)), F.lit(0))
    if table == "motivo":
        checks = [*R.in_range(code, "codigo", 0, None), R.fail(stripped < 3, "descricao", R.TOO_SHORT)]
    elif table in ("natureza_juridica", "qualificacao_socios"):
        hi = 9999 if table == "natureza_juridica" else 99
        checks = [*R.in_range(code, "codigo", 0, hi),
                  R.fail((stripped == 0) & (F.coalesce(code, F.lit(-1)) != 0), "descricao", R.MISSING)]
    else:
        raise ValueError(f"unknown lookup {table!r}")
    errs = R.errors_array(checks)
    return df.select(F.lit(table).alias("tabela"), code.cast("int").alias("codigo"),
                     (F.size(errs) == 0).alias("valido"), errs.alias("erros"))


# --------------------------------------------------------- business rules


def business_rules_empresa(empresa: DataFrame) -> DataFrame:
    root, name, cpf = _col("cnpj_basico"), _col("razao_social"), _col("cpf_extraido")
    rules = [
        (root.isNull() | ~root.between(10_000_000, 99_999_999), "cnpj_basico"),
        (name.isNotNull() & ((strip_ws(name) == "") | is_all_digits(strip_ws(name))), "razao_social"),
        (cpf.isNotNull() & ~cpf_valid(cpf), "cpf_extraido"),
        (_col("capital_social") < 0, "capital_social"),
        (~_col("porte_empresa").between(1, 5), "porte_empresa"),
    ]
    return empresa.select("cnpj_basico", R.first_failure(rules).alias("primeiro_erro"))


def business_rules_simples(simples: DataFrame) -> DataFrame:
    """First failing rule of each tax-regime row: root in range, options S or N if given."""
    root = _col("cnpj_basico")
    rules = [
        (root.isNull() | ~root.between(10_000_000, 99_999_999), "cnpj_basico"),
        *[(F.coalesce(~_col(c).isin("", "S", "N"), F.lit(False)), c) for c in ("opcao_simples", "opcao_mei")],
    ]
    return simples.select("cnpj_basico", R.first_failure(rules).alias("primeiro_erro"))


def business_rules_estabelecimento(est: DataFrame, raw_uf: str = "uf_bruta") -> DataFrame:
    def present(c: Column) -> Column:
        return c.isNotNull() & (c.cast("string") != "")

    cnpj, uf, cep = _col("cnpj_completo"), _col(raw_uf), _col("cep")
    rules = [
        (present(_col("cnpj_basico")) & ~_col("cnpj_basico").between(1, 99_999_999), "cnpj_basico"),
        (present(cnpj) & ~cnpj_valid(cnpj), "cnpj_completo"),
        (present(uf) & ~uf.isin(*_STATES_AND_FOREIGN), "uf"),
        (present(cep) & ~cep.rlike(r"^[0-9]{8}$"), "cep"),
        (present(_col("matriz_filial")) & ~_col("matriz_filial").isin(1, 2), "matriz_filial"),
    ]
    return est.select("cnpj_completo", R.first_failure(rules).alias("primeiro_erro"))


def business_rules_socio(socio: DataFrame) -> DataFrame:
    def present(c: Column) -> Column:
        return c.isNotNull() & (c.cast("string") != "")

    root, pid, ident, name = _col("cnpj_basico"), _col("cnpj_cpf_socio"), _col("identificador_socio"), _col("nome_socio")
    id_ok = F.when(F.length(pid) == 11, cpf_valid(pid)).when(F.length(pid) == 14, cnpj_valid(pid)).otherwise(F.lit(False))
    rules = [
        (root.isNull() | ~root.between(1, 99_999_999), "cnpj_basico"),
        (present(pid) & ~id_ok, "cnpj_cpf_socio"),
        (present(ident) & ~ident.between(1, 9), "identificador_socio"),
        (present(name) & ((F.length(name) < 3) | is_all_digits(name)), "nome_socio"),
    ]
    return socio.select("cnpj_basico", "cnpj_cpf_socio", R.first_failure(rules).alias("primeiro_erro"))


# ------------------------------------------------------ identifier audits


def audit_identifiers(lines: DataFrame) -> DataFrame:
    """Validity flags of company id, state and postcode on raw lines (no repair)."""
    def s(c):
        return strip_field(_col(c))

    cnpj = F.concat(s("cnpj_basico"), s("cnpj_ordem"), s("cnpj_dv"))
    cep = s("cep")
    return lines.select(
        cnpj.alias("cnpj"),
        cnpj_valid(cnpj).alias("cnpj_valido"),
        F.coalesce(F.upper(s("uf")).isin(*_STATES_AND_FOREIGN), F.lit(False)).alias("uf_valido"),
        F.coalesce(cep.rlike(r"^[0-9]{8}$") & ~cep.isin("00000000", "99999999"), F.lit(False)).alias("cep_valido"),
    )


_REPAIRED_FIELDS = ("cep", "cnpj_basico", "cnpj_dv", "cnpj_ordem", "nome_cidade_exterior", "nome_fantasia", "uf")


def repaired_line_fields() -> dict[str, Column]:
    """Canonical ids, postcode, state and names of a raw establishment line."""
    def s(c):
        return strip_field(_col(c))

    def padded(c, n):
        return F.when(s(c) != "", pad_cut(digits_only(s(c)), n)).otherwise(s(c))

    def empty_null(c: Column) -> Column:
        return F.when(c != "", c)

    root = padded("cnpj_basico", 8)
    return {
        "cnpj_basico": empty_null(F.when(root != "00000000", root)),
        "cnpj_ordem": empty_null(padded("cnpj_ordem", 4)),
        "cnpj_dv": empty_null(padded("cnpj_dv", 2)),
        "cep": empty_null(padded("cep", 8)),
        "uf": empty_null(F.substring(F.upper(F.regexp_replace(s("uf"), r"[^\p{L}]", "")), 1, 2)),
        "nome_fantasia": empty_null(F.upper(s("nome_fantasia"))),
        "nome_cidade_exterior": empty_null(F.upper(s("nome_cidade_exterior"))),
    }


def repair_estabelecimento_lines(lines: DataFrame) -> DataFrame:
    """The repaired fields of each line; `corrigidos` lists the changed ones."""
    repaired = repaired_line_fields()
    changed = F.array_compact(F.array(*[
        F.when(~repaired[f].eqNullSafe(strip_field(_col(f))), F.lit(f)) for f in _REPAIRED_FIELDS
    ]))
    order = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "cep", "uf", "nome_fantasia", "nome_cidade_exterior")
    return lines.select(*[repaired[c].alias(c) for c in order], F.array_sort(changed).alias("corrigidos"))


# --------------------------------------------- validate, repair, validate


def _repair_exprs(cols: list[str]) -> list[Column]:
    """Company repair: root digits padded and cut to 8 (0 becomes NULL), name stripped and
    upper-cased, capital re-parsed as text (NULL from 28 digits on), empty text NULL."""
    root = pad_cut(digits_only(_col("cnpj_basico").cast("string")), 8).try_cast("bigint")
    name = F.upper(strip_ws(_col("razao_social")))
    ente = strip_ws(_col("ente_federativo_responsavel"))
    fixes = {
        "cnpj_basico": F.when(root != 0, root),
        "razao_social": F.when(name != "", name),
        "capital_social": parse_capital(F.abs(_col("capital_social")).try_cast("decimal(38,10)").cast("string")),
        "ente_federativo_responsavel": F.when(ente != "", ente),
    }
    return [fixes.get(c, _col(c)) for c in cols]


def clean_validated_empresa(empresa: DataFrame, remove_invalid: bool = True,
                            attempt_correction: bool = True) -> DataFrame:
    """Validate, repair failing rows, validate again, and tag each row's `outcome`.

    Row and repaired copy sit side by side in one projection (no join, no
    shuffle); the checks are staged as separate projections so the plan stays
    small. Rows still failing keep their original values.
    """
    cols = list(empresa.columns)
    first = empresa.withColumn("_ok1", F.size(empresa_errors()) == 0)
    if attempt_correction:
        both = first.select(*cols, "_ok1", *[e.alias(f"_r_{c}") for c, e in zip(cols, _repair_exprs(cols))])
        both = both.withColumn("_ok2", F.size(empresa_errors(prefix="_r_")) == 0)
    else:
        both = first.select(*cols, "_ok1", *[F.col(c).alias(f"_r_{c}") for c in cols], F.lit(False).alias("_ok2"))
    outcome = F.when(F.col("_ok1"), F.lit("valid")).when(F.col("_ok2"), F.lit("corrected")).otherwise(F.lit("invalid"))
    out = both.select(
        *[F.when(F.col("_ok2") & ~F.col("_ok1"), F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        outcome.alias("outcome"),
    )
    if remove_invalid:
        # The rows pass through a one-row generator first: a filter on a generated
        # column is not pushed below it, so the validate-repair-validate expressions
        # are computed once instead of being inlined again into the filter.
        fenced = out.select(F.inline(F.array(F.struct(*out.columns))))
        out = fenced.where(F.col("outcome") != "invalid")
    return out


def double_text(c: Column) -> Column:
    """A double as plain decimal text ('10000000.0', '1500.5'); from 28 digits on with an exponent."""
    t = F.regexp_replace(c.try_cast("decimal(38,10)").cast("string"), r"0+$", "")
    return F.when(t.endswith("."), F.concat(t, F.lit("0"))).otherwise(F.coalesce(t, c.cast("string")))


def error_details(empresa: DataFrame) -> DataFrame:
    """One row per company validation error, with the failing value as text."""
    checked = empresa.withColumn("_erros", empresa_errors())
    exploded = checked.select("*", F.explode("_erros").alias("_erro"))
    campo = F.split_part(F.col("_erro"), F.lit(":"), F.lit(1))
    tipo = F.split_part(F.col("_erro"), F.lit(":"), F.lit(2))
    value = (
        F.when(campo == "cnpj_basico", F.col("cnpj_basico").cast("string"))
        .when(campo == "razao_social", F.col("razao_social"))
        .when(campo == "natureza_juridica", F.col("natureza_juridica").cast("string"))
        .when(campo == "qualificacao_responsavel", F.col("qualificacao_responsavel").cast("string"))
        .when(campo == "capital_social", double_text(F.col("capital_social")))
        .when(campo == "porte_empresa", F.col("porte_empresa").cast("string"))
        .when(campo == "ente_federativo_responsavel", F.col("ente_federativo_responsavel"))
    )
    return exploded.select("cnpj_basico", campo.alias("campo"), tipo.alias("tipo"), value.alias("valor"))
