"""Multi-step jobs: bronze to silver to gold, landings, serving."""
