"""Job plans: the stages chained into discovery, a harvest run and its reports."""
