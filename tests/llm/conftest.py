import pytest


@pytest.fixture(scope="module", autouse=True)
def only_scalable_plans(scalable_plans):
    """Check the executed query plans of every test in this directory for scalability."""
