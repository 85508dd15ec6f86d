from perivox import cli
from perivox.llm import queries

cli.main(modules=[queries])
