"""Job entry points that read inputs, run the plans and write their outputs to a workspace."""
