"""Fixed layouts, code tables and labels of the company registry.

The registry publishes headerless, positional text files. Every layout below
lists the fields in file order; the cleaned tables keep the Portuguese column
names because they are the published data contract.
"""

from __future__ import annotations

# Raw field layouts, in file order.
EMPRESA_FIELDS = (
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte_empresa",
    "ente_federativo_responsavel",
)

ESTABELECIMENTO_FIELDS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
)

SOCIO_FIELDS = (
    "cnpj_basico",
    "identificador_socio",
    "nome_socio",
    "cnpj_cpf_socio",
    "qualificacao_socio",
    "data_entrada_sociedade",
    "pais",
    "representante_legal",
    "nome_representante",
    "qualificacao_representante_legal",
    "faixa_etaria",
)

SIMPLES_FIELDS = (
    "cnpj_basico",
    "opcao_simples",
    "data_opcao_simples",
    "data_exclusao_simples",
    "opcao_mei",
    "data_opcao_mei",
    "data_exclusao_mei",
)

LAYOUTS = {
    "empresa": EMPRESA_FIELDS,
    "estabelecimento": ESTABELECIMENTO_FIELDS,
    "socio": SOCIO_FIELDS,
    "simples": SIMPLES_FIELDS,
}

ENTITIES = ("empresa", "estabelecimento", "socio", "simples")
LOOKUP_TABLES = ("cnae", "motivo", "municipio", "natureza_juridica", "qualificacao_socios")

# File columns added to every raw line: source archive, snapshot folder, landing time.
FILE_COLUMNS = ("arquivo", "snapshot", "recebido")

# Tokens that mean "no value" in the raw files (outside the root column).
NULL_TOKENS = ("", "NULL", "null", "00000000")

# The 27 federative units, alphabetical.
STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# Standard IBGE state number -> abbreviation pairing.
STATE_NUMBERS = {
    11: "RO", 12: "AC", 13: "AM", 14: "RR", 15: "PA", 16: "AP", 17: "TO",
    21: "MA", 22: "PI", 23: "CE", 24: "RN", 25: "PB", 26: "PE", 27: "AL", 28: "SE", 29: "BA",
    31: "MG", 32: "ES", 33: "RJ", 35: "SP",
    41: "PR", 42: "SC", 43: "RS",
    50: "MS", 51: "MT", 52: "GO", 53: "DF",
}

# Names of the 27 state capitals (compared case-insensitively).
STATE_CAPITALS = (
    "Rio Branco", "Maceió", "Macapá", "Manaus", "Salvador", "Fortaleza", "Brasília",
    "Vitória", "Goiânia", "São Luís", "Cuiabá", "Campo Grande", "Belo Horizonte", "Belém",
    "João Pessoa", "Curitiba", "Recife", "Teresina", "Rio de Janeiro", "Natal",
    "Porto Alegre", "Porto Velho", "Boa Vista", "Florianópolis", "São Paulo", "Aracaju",
    "Palmas",
)

# Legal-nature codes that the private-company export keeps under the 'codes' rule.
PRIVATE_NATURE_CODES = (201, 206, 213, 214, 224, 228, 230, 231, 267)

NOT_INFORMED = "Não informado"

# Panel labels: code -> label.
HEAD_OFFICE_LABELS = {1: "Matriz", 2: "Filial"}
STATUS_LABELS = {1: "Nula", 2: "Ativa", 3: "Suspensa", 4: "Inapta", 8: "Baixada"}
STATUS_TYPE_LABELS = {1: "Ativa", 2: "Baixa Voluntária", 3: "Outras Baixas"}
STATUS_TYPE_DEFAULT = "Outras Situações"
SIZE_LABELS = {1: "Micro", 2: "Pequena", 3: "Média", 4: "Grande", 5: "Demais"}
OPTION_LABELS = {"S": "Sim", "N": "Não"}

# Built-in labels used when the status-reason lookup is missing.
FALLBACK_REASON_LABELS = {
    1: "Extinção por Encerramento",
    2: "Incorporação",
    3: "Fusão",
    4: "Cisão",
    5: "Encerramento de Falência",
    6: "Encerramento de Liquidação",
    7: "Cancelamento de Baixa",
}

# Built-in labels used when the legal-nature lookup is missing.
FALLBACK_NATURE_LABELS = {
    1: "Administração Pública",
    2: "Entidade Empresarial",
    3: "Entidade sem Fins Lucrativos",
    4: "Pessoa Física",
    5: "Organização Internacional",
}

# The 26 panel columns, in published order.
PANEL_COLUMNS = (
    "cnpj_basico",
    "matriz_filial",
    "descricao_matriz_filial",
    "codigo_situacao",
    "descricao_situacao",
    "tipo_situacao_cadastral",
    "descricao_tipo_situacao",
    "codigo_motivo",
    "descricao_motivo",
    "data_situacao_cadastral",
    "data_inicio_atividades",
    "codigo_cnae",
    "natureza_juridica",
    "descricao_natureza_juridica",
    "porte_empresa",
    "descricao_porte",
    "opcao_simples",
    "data_opcao_simples",
    "data_exclusao_simples",
    "opcao_mei",
    "data_opcao_mei",
    "data_exclusao_mei",
    "codigo_ibge",
    "nome_municipio",
    "uf",
    "sigla_uf",
)

# Spellings of yes and no accepted in the regime options (after strip + upper case).
YES_SPELLINGS = ("S", "SIM", "YES", "1", "TRUE", "VERDADEIRO")
NO_SPELLINGS = ("N", "NAO", "NÃO", "NO", "0", "FALSE", "FALSO")

# Archive name prefixes (case-insensitive) routed to entities.
ARCHIVE_PREFIXES = {
    "empresas": "empresa",
    "estabelecimentos": "estabelecimento",
    "socios": "socio",
    "simples": "simples",
}
LOOKUP_ARCHIVE_PREFIXES = ("cnaes", "motivos", "municipios", "naturezas", "qualificacoes", "paises")

# Rows per output file for cleaned entities and row-group size for the panel.
MAX_ROWS_PER_FILE = 500_000
PANEL_ROW_GROUP_ROWS = 100_000
