"""ledgerlake: load a relational source into a Bronze/Silver data lake and check it, as Spark jobs.

The library is a set of plain functions from DataFrame to DataFrame (or Column to
Column).  The worked example is a seven-table retail-bank schema whose table and
column names are kept as the source database spells them (Clientes = customers,
Agencias = branches, Contas = accounts, Cartoes = cards, Tipos_Transacao =
transfer types, Transacoes = transfers, Emprestimos = loans).
"""

__version__ = "0.1.0"
