import re

import pytest

from hearthstat.llm.tokens import Vocabulary
from tests.comparing import get_executed_plan
from tests.llm.made_up import documents, edge_case_documents


@pytest.fixture(scope="session")
def odd_rows():
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def runs_python():
    return lambda df: bool(re.search("Python|Arrow|Pandas", get_executed_plan(df)))
