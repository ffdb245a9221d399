"""DataFrame-to-DataFrame operators: profiles, label-window counts, online funnel,
receipt sequences, approximate aggregates and feature selection."""
