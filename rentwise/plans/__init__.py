"""Jobs composed from the operators: campaign, exploration, audits and feed hygiene."""
