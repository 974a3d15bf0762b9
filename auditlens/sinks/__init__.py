"""Writers for findings: quoted CSV text in the saved-report format."""
