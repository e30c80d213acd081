"""DataFrame -> DataFrame steps: order documents, dashboard metrics, and
archive selection and re-flagging."""
