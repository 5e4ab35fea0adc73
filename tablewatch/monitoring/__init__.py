"""Platform health reports built from the copy log, validation log, registry and event feed."""
