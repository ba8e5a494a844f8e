"""Companies with near-identical names.

Names are normalised (accents folded, punctuation removed, legal-form suffixes
dropped, words sorted), and companies sharing a normalised name form a group.
Each company is linked to its group's reference company (the smallest root)
rather than to every other member, so the output grows linearly with the
registry even when one name is shared by thousands of companies.

Groups whose names differ by one letter of one word (changed, added or missing)
are linked through their reference companies. Both names give the same key once
that letter is left out, so they meet in a join on such keys. Only distinct names
take part, and a key can stem from a few hundred names at most: no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.session import stored

# Accented letters and their plain forms (Portuguese alphabet).
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"

# Legal-form words ignored when comparing names.
LEGAL_FORM_WORDS = ("LTDA", "ME", "EPP", "EIRELI", "SA", "S/A", "MEI", "EI", "CIA", "SS")

# Shorter words, and words with digits, count as different when one letter differs.
LONG_WORD = 5


def normalized_name(name: Column) -> Column:
    """Upper case, accents folded, punctuation removed, legal-form words dropped, words sorted."""
    up = F.translate(F.upper(name), ACCENTED, PLAIN)
    cleaned = F.regexp_replace(F.regexp_replace(up, r"S/A", " SA "), r"[^A-Z0-9 ]", " ")
    words = F.filter(F.split(F.trim(cleaned), r"\s+"), lambda w: (w != "") & ~w.isin(*LEGAL_FORM_WORDS))
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def one_letter_apart(names: DataFrame) -> DataFrame:
    """Pairs (nome_a < nome_b) of distinct normalised names that differ by one letter of one long word."""
    words = names.select("nome_normalizado", F.split("nome_normalizado", " ").alias("palavras"))
    word = words.select("nome_normalizado", "palavras", F.posexplode("palavras").alias("n", "palavra")) \
        .where((F.length("palavra") >= LONG_WORD - 1) & ~F.col("palavra").rlike("[0-9]"))
    rest = F.array_join(F.filter("palavras", lambda _, i: i != F.col("n")), " ")
    letters = F.explode(F.sequence(F.lit(0), F.length("palavra"))).alias("letra")  # 0 leaves the word whole
    cut = word.select("nome_normalizado", "palavra", rest.alias("resto"), letters).select(
        "nome_normalizado", "palavra", "resto",
        F.when(F.col("letra") == 0, F.col("palavra")).otherwise(
            F.concat(F.expr("substring(palavra, 1, letra - 1)"), F.expr("substring(palavra, letra + 1)"))).alias("chave"))
    cut = cut.distinct()
    other = cut.select("resto", "chave", F.col("nome_normalizado").alias("nome_b"), F.col("palavra").alias("palavra_b"))
    met = cut.join(other, ["resto", "chave"]).where(F.col("nome_normalizado") < F.col("nome_b"))
    near = (F.levenshtein("palavra", "palavra_b") == 1) & (F.greatest(F.length("palavra"), F.length("palavra_b")) >= LONG_WORD)
    return met.where(near).select(F.col("nome_normalizado").alias("nome_a"), "nome_b").distinct()


def similar_company_names(empresa: DataFrame) -> DataFrame:
    """(company, reference company) where the normalised names are equal or one letter apart.

    With `letras_diferentes` 0, a member of a group and the group's reference company; with 1, the reference
    companies of two groups. `grupo_tamanho` is the number of companies with the company's own normalised name.
    """
    rows = empresa.where(F.col("cnpj_basico").isNotNull() & F.col("razao_social").isNotNull()).select(
        "cnpj_basico", "razao_social", normalized_name(F.col("razao_social")).alias("nome_normalizado"))
    rows = rows.where(F.col("nome_normalizado") != "")
    groups = stored(rows.groupBy("nome_normalizado").agg(
        F.min(F.struct("cnpj_basico", "razao_social")).alias("referencia"),
        F.count_distinct("cnpj_basico").alias("grupo_tamanho")), "nomes")
    equal = rows.join(groups.where("grupo_tamanho > 1"), "nome_normalizado") \
        .where(F.col("cnpj_basico") != F.col("referencia.cnpj_basico")) \
        .select("cnpj_basico", F.col("referencia.cnpj_basico").alias("cnpj_referencia"), "razao_social",
                "nome_normalizado", "grupo_tamanho", F.lit(0).alias("letras_diferentes")) \
        .dropDuplicates(["cnpj_basico", "cnpj_referencia", "razao_social"])
    first = groups.select(F.col("nome_normalizado").alias("nome_a"), F.col("referencia.cnpj_basico").alias("cnpj_referencia"))
    near = one_letter_apart(groups).join(first, "nome_a").join(groups, F.col("nome_b") == F.col("nome_normalizado")) \
        .where(F.col("referencia.cnpj_basico") != F.col("cnpj_referencia")) \
        .select("referencia.cnpj_basico", "cnpj_referencia", "referencia.razao_social", "nome_normalizado",
                "grupo_tamanho", F.lit(1).alias("letras_diferentes"))
    return equal.unionByName(near)
