"""Model fixtures shared across test modules."""

import pytest

from shoptide.llm.secret_examples import starter_findings
from shoptide.llm.secret_scan import train_secret_model


@pytest.fixture(scope="session")
def secret_model(spark):
    return train_secret_model(starter_findings(spark))
